-- Every non-blank CSV line: its fields, typed values, and what is known of its file's header.
WITH split AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda x: nullif(if(x LIKE '"%"', replace(x[2:-2], '""', '"'), x), '')
    ) AS f
    FROM stock_landing WHERE trim(line, ' ') <> ''
)
SELECT folder_date, file_id, line, f AS fields,
    line_no = first(line_no) OVER file AS is_header,
    first(f) OVER file IS DISTINCT FROM @stock_field_names AS has_wrong_header,
    len(f) = 15
        AND [x FOR x IN f[6:10] IF NOT (x SIMILAR TO '[+-]?\d+') OR
            x IS NOT NULL AND try_cast(x AS BIGINT) IS NULL] = []
        AND [x FOR x IN f[11:12] IF x IS NOT NULL AND try_cast(x AS DECIMAL(12, 4)) IS NULL] = []
        AND try_cast(f[14] AS TIMESTAMP)::VARCHAR IS NOT DISTINCT FROM f[14]
        AND try_cast(f[15] AS DATE)::VARCHAR IS NOT DISTINCT FROM f[15] AS is_well_formed
FROM split
WINDOW file AS (PARTITION BY folder_date, file_id ORDER BY line_no)
