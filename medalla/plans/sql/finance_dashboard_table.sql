-- uses: finance_execution
SELECT * FROM finance_execution
