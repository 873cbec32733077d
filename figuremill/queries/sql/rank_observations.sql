-- uses: ordered_observations, key_evidence
SELECT
    canonical_company, period, canonical_metric,
    (row_number() OVER (PARTITION BY canonical_company, period, canonical_metric ORDER BY source.precedence))::INT
        AS source_rank,
    source_file, provenance, value_raw, value_num,
    n_sources, n_distinct_values, has_prior_column_source, winning_value
FROM ordered_observations AS source JOIN key_evidence USING (canonical_company, period, canonical_metric)
