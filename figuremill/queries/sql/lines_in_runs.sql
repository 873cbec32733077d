-- uses: classify_lines
SELECT *, (sum(opens_run::INT) OVER (PARTITION BY source_file ORDER BY line_no))::INT AS run_no
FROM (
    SELECT *, kind IS DISTINCT FROM lag(kind) OVER (PARTITION BY source_file ORDER BY line_no) AS opens_run
    FROM classify_lines
)
