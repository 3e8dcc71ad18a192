-- uses: fast_enrolment
SELECT * FROM fast_enrolment
