-- Every non-blank JSON line, with the text and JSON type of its 15 members in schema order.
WITH objects AS (
    SELECT *, if(json_valid(line), line, NULL)::JSON AS object
    FROM shipping_landing WHERE trim(line, ' ') <> ''
), members AS (
    SELECT *,
        [json_extract_string(object, '$.' || name) FOR name IN names] AS f,
        [ifnull(json_type(object, '$.' || name), 'NULL') FOR name IN names] AS t
    FROM (SELECT *, @shipping_field_names AS names FROM objects)
)
SELECT folder_date, file_id, line, object, f AS fields, (
    json_type(object) = 'OBJECT'
    AND list_has_all(['NULL', 'VARCHAR', 'BIGINT', 'UBIGINT'], t[1:5] || t[7:8] || t[12:13])
    AND (t[6] = 'NULL' OR t[6] LIKE '%BIGINT' AND try_cast(f[6] AS BIGINT) IS NOT NULL)
    AND [x FOR x IN f[9:11] IF try_cast(x AS DATE)::VARCHAR IS DISTINCT FROM x] = []
    AND (t[14] = 'NULL' OR t[14] <> 'VARCHAR' AND try_cast(f[14] AS DECIMAL(12, 4)) IS NOT NULL)
    AND try_cast(f[15] AS TIMESTAMP)::VARCHAR IS NOT DISTINCT FROM f[15]
) IS TRUE AS is_well_formed
FROM members
