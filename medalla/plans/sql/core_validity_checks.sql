-- uses: core_checks
SELECT * FROM core_checks
