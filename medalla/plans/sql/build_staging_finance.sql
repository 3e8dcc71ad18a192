-- uses: staged_finance
SELECT * FROM staged_finance
