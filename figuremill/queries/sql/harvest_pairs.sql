-- uses: lines_in_runs, scan_report_folder
WITH runs AS (
    SELECT
        source_file,
        run_no,
        kind,
        min(line_no) AS first_line_no,
        list(line_text ORDER BY line_no) AS lines,
        arg_max(is_header, line_no) AS ends_in_header,
        CASE WHEN arg_max(can_label, line_no) THEN arg_max(line_text, line_no) END AS own_label
    FROM lines_in_runs
    GROUP BY ALL
),
carried AS (
    SELECT
        *,
        CASE WHEN lag(kind) OVER reading = 'period' THEN lag(own_label, 2) OVER reading
             ELSE lag(own_label) OVER reading END AS label_raw,
        last_value(
            CASE WHEN kind = 'period' THEN lines
                 WHEN ends_in_header OR run_no = 1 THEN [coalesce(file_period, 'unknown')] END IGNORE NULLS
        ) OVER reading AS quarters
    FROM runs JOIN scan_report_folder USING (source_file)
    WINDOW reading AS (PARTITION BY source_file ORDER BY run_no)
),
cells AS (
    SELECT *, unnest(lines) AS value_raw, generate_subscripts(lines, 1) AS place, len(lines) <= len(quarters) AS fits
    FROM carried
    WHERE kind = 'value' AND label_raw IS NOT NULL
)
SELECT
    source_file,
    (first_line_no + place - 1)::INT AS line_no,
    file_company,
    file_period,
    CASE WHEN fits THEN quarters[place] ELSE coalesce(file_period, 'unknown') END AS period,
    label_raw,
    value_raw
FROM cells
WHERE fits OR place = 1
