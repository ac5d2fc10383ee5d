-- Every line of every upload that is not blank, numbered from 1 and split into its fields.
WITH files AS (
    SELECT file_path,
        list_filter(
            regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '[\r\n]'),
            lambda line: regexp_matches(line, '[^\x00-\x20]')
        ) AS lines
    FROM landing_files
),
split AS (
    SELECT file_path, line_no,
        list_transform(
            regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1),
            lambda field: nullif(
                CASE WHEN field LIKE '"%'
                    THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                    ELSE field
                END, '')
        ) AS fields
    FROM (
        SELECT file_path, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files
    )
)
SELECT *,
    CASE WHEN regexp_full_match(
            fields[6], '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*|NaN|-?Inf(inity)?')
        THEN TRY_CAST(fields[6] AS DOUBLE)
    END AS amount
FROM split
