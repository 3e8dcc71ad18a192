-- uses: staged_efficiency
SELECT * FROM staged_efficiency
