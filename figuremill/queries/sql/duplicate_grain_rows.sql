SELECT
    source_file, company_name, period, canonical_metric,
    count(*) AS n_rows,
    count(DISTINCT value_raw) AS n_values,
    count(DISTINCT reported_label) AS n_labels,
    count(DISTINCT (currency, reported_label, value_raw, verification, notes, loaded_at)) = 1 AS is_plain_repeat
FROM raw_extractions
GROUP BY ALL
HAVING n_rows > 1
