-- uses: stage_observations, snapshot_fact
SELECT
    stated.source_file,
    count(*) AS n_observations,
    count(DISTINCT canonical_company) AS n_companies,
    count(*) FILTER (fact.provenance = 'own_report') AS n_checked,
    count(*) FILTER (fact.provenance = 'own_report' AND fact.value_num = stated.value_num) AS n_agreeing,
    n_agreeing / nullif(n_checked, 0) AS agreement_rate,
    count(*) FILTER (fact.provenance = 'snapshot') AS n_snapshot_only
FROM stage_observations AS stated JOIN snapshot_fact AS fact USING (canonical_company, period, canonical_metric)
WHERE stated.provenance = 'snapshot'
GROUP BY stated.source_file
