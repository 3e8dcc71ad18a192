-- uses: reconciliation
SELECT * FROM reconciliation
