SELECT
    date_trunc('week', loaded_at)::TIMESTAMP AS week_start,
    count(*) AS n_rows,
    count(*) FILTER (verification = 'pair') AS n_pair,
    count(*) FILTER (verification = 'value_only') AS n_value_only,
    count(*) FILTER (verification = 'none') AS n_none,
    count(*) FILTER (verification NOT IN ('pair', 'value_only', 'none')) AS n_other,
    avg((verification <> 'pair')::INT) AS review_share
FROM raw_extractions
GROUP BY ALL
