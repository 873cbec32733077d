-- uses: raw_rows, snapshot_fact
SELECT
    source_file, n_rows, loaded_at,
    count(metric_key) AS n_facts_won,
    coalesce(sum(n_sources), 0)::BIGINT AS n_sources_behind
FROM (SELECT source_file, count(*) AS n_rows, max(loaded_at) AS loaded_at FROM raw_rows GROUP BY ALL)
LEFT JOIN snapshot_fact USING (source_file)
GROUP BY ALL
