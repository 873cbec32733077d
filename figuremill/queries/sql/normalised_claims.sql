-- uses: flatten_records, scan_report_folder
SELECT
    *,
    lower(trim(regexp_replace(reported_label, '[\t-\r\x85\pZ]+', ' ', 'g'), ' ')) AS label_norm,
    regexp_replace(replace(value_raw, ' ', ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS value_norm
FROM flatten_records SEMI JOIN scan_report_folder USING (source_file)
