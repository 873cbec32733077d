-- uses: appended_rows
SELECT * FROM raw_extractions UNION ALL SELECT * FROM appended_rows
