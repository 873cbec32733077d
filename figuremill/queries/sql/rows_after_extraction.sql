-- uses: extract_reports
SELECT * FROM raw_extractions
UNION ALL
SELECT nullif(COLUMNS(* EXCLUDE (company_no, claim_no)), ''), NULL
FROM extract_reports ANTI JOIN raw_extractions USING (source_file)
