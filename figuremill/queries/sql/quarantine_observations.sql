-- uses: checked_observations
SELECT
    source_file, reported_company AS company_name, period, currency, canonical_metric, reported_label, value_raw,
    verification, notes, loaded_at, reasons
FROM checked_observations
WHERE reasons <> ''
