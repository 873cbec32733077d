-- uses: checked_observations
WITH files AS (
    SELECT
        source_file, doc_period, source_type,
        min(loaded_at)::DATE - last_day(make_date(doc_period[4:]::INT, 3 * doc_period[2]::INT, 1)) AS delay
    FROM checked_observations
    WHERE doc_period <> ''
    GROUP BY source_file, doc_period, source_type
)
SELECT
    doc_period,
    source_type,
    count(*) AS n_files,
    list(delay ORDER BY delay)[(count(*) + 1) // 2]::INT AS median_days,
    list(delay ORDER BY delay)[(9 * count(*) + 9) // 10]::INT AS p90_days,
    max(delay)::INT AS max_days
FROM files
GROUP BY ALL
