-- uses: map_labels_by_alias, normalised_claims, validate_records
WITH mapped AS (
    SELECT *, regexp_replace(replace(value_raw, ' ', ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS value_norm
    FROM map_labels_by_alias
)
SELECT
    source_file,
    period,
    canonical_metric,
    any_value(mapped.value_raw) AS alias_value,
    count(claim_no) AS n_claims,
    CASE
        WHEN n_claims = 0 THEN 'missed'
        WHEN alias_value IS NULL THEN 'claim_only'
        WHEN bool_or(claim.value_norm = mapped.value_norm) THEN 'agree'
        ELSE 'differ'
    END AS outcome
FROM mapped FULL JOIN normalised_claims AS claim USING (source_file, period, canonical_metric)
WHERE source_file NOT ILIKE 'portfolio_snapshot%'
    AND source_file IN (SELECT source_file FROM validate_records WHERE status = 'ok')
GROUP BY 1, 2, 3
