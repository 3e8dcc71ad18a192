-- uses: staged_staff
SELECT * FROM staged_staff
