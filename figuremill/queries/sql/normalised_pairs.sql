-- uses: harvest_pairs
SELECT
    *,
    lower(trim(regexp_replace(label_raw, '[\t-\r\x85\pZ]+', ' ', 'g'), ' ')) AS label_norm,
    regexp_replace(replace(value_raw, ' ', ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS value_norm,
    source_file ILIKE 'portfolio_snapshot%' AS in_snapshot
FROM harvest_pairs
