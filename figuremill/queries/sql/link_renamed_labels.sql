-- uses: normalised_pairs
WITH RECURSIVE printed AS (
    SELECT DISTINCT file_company, source_file, label_norm, period, value_norm
    FROM normalised_pairs
    WHERE file_company IS NOT NULL AND NOT in_snapshot
),
links AS (
    SELECT file_company, a.label_norm AS reached, b.label_norm AS neighbour
    FROM printed AS a JOIN printed AS b USING (file_company, period, value_norm)
    EXCEPT
    SELECT file_company, a.label_norm, b.label_norm
    FROM printed AS a JOIN printed AS b USING (file_company, source_file)
),
reach AS (
    SELECT file_company, label_norm, label_norm AS reached FROM printed
    UNION
    SELECT file_company, label_norm, neighbour FROM reach JOIN links USING (file_company, reached)
)
SELECT file_company, label_norm, min(reached) AS group_label, count(*) AS group_size
FROM reach
GROUP BY ALL
