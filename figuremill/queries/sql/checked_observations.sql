-- uses: type_observations, tracked_metrics
SELECT
    *,
    if(source_file ILIKE 'portfolio_snapshot%', 'snapshot', 'standalone') AS source_type,
    replace(regexp_extract(source_file, 'Q[1-4]_20[0-9][0-9]'), '_', ' ') AS doc_period,
    if(source_type = 'snapshot', 'snapshot', if(period = doc_period, 'own_report', 'prior_column')) AS provenance,
    concat_ws(
        ',',
        if(canonical_company IS NULL, 'company', NULL),
        if(period_sort IS NULL, 'period', NULL),
        if(canonical_metric IN (FROM tracked_metrics), NULL, 'metric'),
        if(value_num IS NULL, 'value', NULL),
        if(verification IN ('pair', 'value_only', 'none'), NULL, 'verification')
    ) AS reasons
FROM type_observations
