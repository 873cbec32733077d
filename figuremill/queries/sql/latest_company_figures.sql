-- uses: comparable_facts
SELECT
    canonical_company, canonical_metric, period, value_num, currency, provenance, verification,
    max(quarter_no) OVER (PARTITION BY canonical_company) - quarter_no AS quarters_stale
FROM comparable_facts
QUALIFY quarter_no = max(quarter_no) OVER (PARTITION BY canonical_company, canonical_metric)
