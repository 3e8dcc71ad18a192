-- uses: staff_headcount
SELECT * FROM staff_headcount
