-- uses: ordered_observations
WITH loads AS (
    SELECT DISTINCT
        loaded_at AS valid_from,
        min(precedence) OVER (PARTITION BY canonical_company, period, canonical_metric ORDER BY loaded_at) AS precedence
    FROM ordered_observations
),
starts AS (
    SELECT *
    FROM loads JOIN ordered_observations USING (precedence)
    QUALIFY (value_num, source_file) IS DISTINCT FROM lag((value_num, source_file))
        OVER (PARTITION BY canonical_company, period, canonical_metric ORDER BY valid_from)
)
SELECT
    canonical_company, period, canonical_metric,
    (row_number() OVER in_time)::INT AS version_no,
    valid_from,
    lead(valid_from) OVER in_time AS valid_to,
    value_num, source_file, provenance
FROM starts
WINDOW in_time AS (PARTITION BY canonical_company, period, canonical_metric ORDER BY valid_from)
