-- uses: scan_report_folder, validate_records, extract_reports
WITH corrected AS (
    SELECT source_file
    FROM validate_records SEMI JOIN scan_report_folder USING (source_file)
    WHERE status = 'ok' AND source_file IN (SELECT source_file FROM raw_extractions)
)
SELECT * FROM raw_extractions ANTI JOIN corrected USING (source_file)
UNION ALL
SELECT nullif(COLUMNS(* EXCLUDE (company_no, claim_no)), ''), NULL
FROM extract_reports SEMI JOIN corrected USING (source_file)
