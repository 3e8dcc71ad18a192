-- uses: raw_lineage
SELECT 'raw_download' AS check_name,
       (SELECT COUNT(*) FROM raw_lineage r WHERE NOT EXISTS (SELECT 1 FROM file_downloads d WHERE d.download_id = r.download_id)) AS orphans
UNION ALL SELECT 'download_run',
       (SELECT COUNT(*) FROM file_downloads d WHERE NOT EXISTS (SELECT 1 FROM load_runs r WHERE r.run_id = d.run_id))
UNION ALL SELECT 'run_instance',
       (SELECT COUNT(*) FROM load_runs r WHERE NOT EXISTS (SELECT 1 FROM instances i WHERE i.instance_key = r.instance_key))
UNION ALL SELECT 'quarantine_run',
       (SELECT COUNT(*) FROM quarantine q WHERE NOT EXISTS (SELECT 1 FROM load_runs r WHERE r.run_id = q.run_id))
UNION ALL SELECT 'step_run',
       (SELECT COUNT(*) FROM step_events s WHERE NOT EXISTS (SELECT 1 FROM load_runs r WHERE r.run_id = s.run_id))
