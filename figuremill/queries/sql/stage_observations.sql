-- uses: checked_observations
SELECT * EXCLUDE (reasons) FROM checked_observations WHERE reasons = ''
