-- uses: ordered_observations
SELECT
    canonical_company, period, canonical_metric,
    min(precedence) AS precedence,
    count(*) AS n_sources,
    count(DISTINCT value_num) AS n_distinct_values,
    bool_or(provenance = 'prior_column') AS has_prior_column_source,
    arg_min(value_num, precedence) AS winning_value,
    max(loaded_at) AS max_loaded_at
FROM ordered_observations
GROUP BY ALL
