-- uses: lines_in_runs
SELECT
    source_file,
    run_no,
    kind,
    min(line_no) AS first_line_no,
    count(*) AS n_lines,
    string_agg(line_text, chr(10) ORDER BY line_no) AS run_text
FROM lines_in_runs
GROUP BY ALL
