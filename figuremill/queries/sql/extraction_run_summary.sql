-- uses: scan_report_folder, validate_records, classify_lines, harvest_pairs, extract_reports
SELECT
    source_file,
    coalesce(status, 'missing') AS record_status,
    coalesce(n_lines, 0) AS n_lines,
    coalesce(n_harvested, 0) AS n_harvested,
    count(verification) AS n_claims,
    count(*) FILTER (verification = 'pair') AS n_pair,
    count(*) FILTER (verification = 'value_only') AS n_value_only,
    count(*) FILTER (verification = 'none') AS n_none
FROM scan_report_folder
LEFT JOIN validate_records USING (source_file)
LEFT JOIN (SELECT source_file, count(*) AS n_lines FROM classify_lines GROUP BY ALL) USING (source_file)
LEFT JOIN (SELECT source_file, count(*) AS n_harvested FROM harvest_pairs GROUP BY ALL) USING (source_file)
LEFT JOIN extract_reports USING (source_file)
GROUP BY ALL
