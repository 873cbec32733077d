-- uses: record_entries, validate_records
SELECT
    source_file,
    company_no,
    claim_no,
    company ->> '$.company_name' AS company_name,
    company ->> '$.period' AS report_period,
    company ->> '$.currency' AS currency,
    entry ->> '$.period' AS period,
    entry ->> '$.canonical_metric' AS canonical_metric,
    entry ->> '$.reported_label' AS reported_label,
    entry ->> '$.value_raw' AS value_raw,
    coalesce(entry ->> '$.notes', '') AS notes
FROM record_entries JOIN validate_records USING (source_file)
WHERE status = 'ok'
