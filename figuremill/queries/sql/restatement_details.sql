-- uses: snapshot_fact, ordered_observations
WITH latest AS (
    SELECT *, try_cast(doc_period[4:] AS INT) + (try_cast(doc_period[2] AS INT) - 1) / 4 AS filed
    FROM ordered_observations
    WHERE provenance = 'prior_column' AND filed > period_sort
    QUALIFY row_number() OVER (PARTITION BY canonical_company, period, canonical_metric ORDER BY filed DESC, precedence) = 1
)
SELECT
    canonical_company, period, canonical_metric,
    fact.value_num AS original_value,
    fact.source_file AS original_file,
    latest.value_num AS restated_value,
    latest.source_file AS restating_file,
    doc_period AS restated_in,
    restated_value - original_value AS difference,
    difference / nullif(abs(original_value), 0) AS relative_change
FROM snapshot_fact AS fact JOIN latest USING (canonical_company, period, canonical_metric)
WHERE fact.provenance = 'own_report' AND fact.value_num <> latest.value_num
