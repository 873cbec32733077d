WITH delivered AS (
    SELECT 'raw_extractions' AS target_table, source_file, delivered_at,
        source_file IN (SELECT source_file FROM raw_extractions) AS was_loaded
    FROM incoming_extractions
    UNION ALL
    SELECT 'document_notes', source_file, delivered_at, source_file IN (SELECT source_file FROM document_notes)
    FROM incoming_notes
),
decided AS (
    SELECT *, NOT was_loaded AND delivered_at = min(delivered_at) OVER (PARTITION BY target_table, source_file)
        AS is_inserted
    FROM delivered
),
batches AS (
    SELECT
        target_table,
        delivered_at,
        count(*) FILTER (is_inserted) AS n_inserted,
        count(*) FILTER (NOT is_inserted) AS n_skipped,
        count(DISTINCT source_file) FILTER (is_inserted) AS n_new_files
    FROM decided
    GROUP BY ALL
)
SELECT
    *,
    (
        if(target_table = 'raw_extractions', (SELECT count(*) FROM raw_extractions), (SELECT count(*) FROM document_notes))
        + sum(n_inserted) OVER (PARTITION BY target_table ORDER BY delivered_at)
    )::BIGINT AS n_total
FROM batches
