-- uses: type_observations
SELECT
    canonical_company,
    string_agg(DISTINCT former_name, '; ' ORDER BY former_name) AS former_names,
    max(nullif(currency, 'unknown')) AS reporting_currency,
    count(DISTINCT source_file) AS n_source_documents,
    min(period_sort) AS first_period_sort,
    max(period_sort) AS last_period_sort
FROM (SELECT *, nullif(reported_company, canonical_company) AS former_name FROM type_observations)
WHERE canonical_company IS NOT NULL
GROUP BY ALL
