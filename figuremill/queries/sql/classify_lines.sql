-- uses: scan_report_folder
WITH split AS (
    SELECT source_file, regexp_split_to_array(report_text, '[\n-\r\x1c-\x1e\x85\x{2028}\x{2029}]') AS lines
    FROM scan_report_folder
),
stripped AS (
    SELECT
        source_file,
        generate_subscripts(lines, 1) AS place,
        regexp_replace(unnest(lines), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS line_text
    FROM split
)
SELECT
    source_file,
    (row_number() OVER (PARTITION BY source_file ORDER BY place))::INT AS line_no,
    line_text,
    CASE
        WHEN regexp_full_match(line_text, 'Q[1-4] 20\p{Nd}\p{Nd}') THEN 'period'
        WHEN regexp_full_match(
            line_text, '\(?[+\-]?\$?[\p{Nd},]+(\.\p{Nd}+)?[\t-\r\x85\pZ]*(M|B|k|K|bps|x|%)?\)?'
        ) THEN 'value'
        ELSE 'text'
    END AS kind,
    line_text IN (
        'Metric', 'Item', 'KPI', 'Stage', 'Sector', 'Platform Metric', 'Opportunities', 'Total Pipeline',
        'Weighted', 'Outstanding Balance', 'Share of Book'
    ) AS is_header,
    kind = 'text' AND NOT is_header AND length(line_text) < 60 AS can_label
FROM stripped
WHERE line_text <> ''
