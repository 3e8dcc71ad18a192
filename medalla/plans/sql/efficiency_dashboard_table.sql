-- uses: efficiency_status
SELECT * FROM efficiency_status
