-- uses: staged_enrolment
SELECT * FROM staged_enrolment
