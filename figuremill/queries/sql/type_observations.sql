-- uses: raw_rows
SELECT
    source_file,
    coalesce((SELECT canonical_company FROM entity_map WHERE reported_name = company_name), company_name)
        AS canonical_company,
    company_name AS reported_company,
    period, currency, canonical_metric, reported_label, value_raw, verification, notes, loaded_at,
    CASE
        WHEN contains(value_raw, '%') THEN 'pct'
        WHEN suffix = 'bps' THEN 'bps'
        WHEN suffix = 'x' THEN 'ratio_x'
        WHEN suffix <> '' THEN 'currency_m'
        ELSE 'count'
    END AS unit,
    if(value_raw[1] IN ('(', '-'), -1e0, 1e0)
        * try_cast(replace(regexp_extract(value_raw, '[0-9][0-9,]*(\.[0-9]+)?'), ',', '') AS DOUBLE)
        * if(unit = 'currency_m', MAP {'B': 1e3, 'M': 1e0, 'k': 1e-3, 'K': 1e-3}[suffix], 1e0) AS value_num,
    try_cast(regexp_extract(period, 'Q([1-4])', 1) AS INT) AS period_quarter,
    try_cast(regexp_extract(period, '[0-9]{4}') AS INT) AS period_year,
    period_year + (period_quarter - 1) / 4 AS period_sort
FROM (SELECT *, regexp_extract(value_raw, '(bps|x|M|B|k|K)\)?$', 1) AS suffix FROM raw_rows)
