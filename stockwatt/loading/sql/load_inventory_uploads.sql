-- The well-formed upload lines as typed rows.
WITH lines AS (
    SELECT *, [trim(field, ' ') FOR field IN string_split(line_text, ',')] AS f
    FROM inventory_uploads
    WHERE trim(line_text, ' ') <> '' AND trim(split_part(line_text, ',', 1), ' ') <> 'date'
),
fields AS (
    SELECT line_id, unnest(range(1, 11)) AS field_no, unnest(f) AS text FROM lines WHERE len(f) = 10
),
checked AS (
    SELECT line_id, field_no,
        CASE
            WHEN text = '' THEN 'empty'
            WHEN field_no = 1 THEN if(
                regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    AND try_cast(text AS DATE) >= DATE '0001-01-01', NULL, 'bad_date')
            WHEN field_no <= 4 THEN if(length(text) <= 10, NULL, 'too_long')
            WHEN field_no <= 8 THEN if(
                regexp_full_match(text, '-?[0-9]+') AND try_cast(text AS INTEGER) IS NOT NULL,
                NULL, 'bad_integer')
            WHEN field_no = 9 THEN if(lower(text) IN ('true', 'false'), NULL, 'bad_boolean')
            ELSE if(
                regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?')
                    AND abs(try_cast(regexp_extract(text, '-?[0-9]+(\.[0-9]{1,3})?')
                        AS DECIMAL(18, 3))) < 9999.995,
                NULL, 'bad_decimal')
        END AS fault
    FROM fields
),
faults AS (
    SELECT line_id, arg_min(fault, field_no) AS reason, min(field_no)::INTEGER AS field_no
    FROM checked WHERE fault IS NOT NULL GROUP BY line_id
    UNION ALL
    SELECT line_id, 'field_count', NULL FROM lines WHERE len(f) <> 10
)
SELECT line_id, file_name, try_cast(f[1] AS DATE) AS stock_date, f[2] AS quarter_label,
    f[3] AS warehouse_id, f[4] AS product_id, try_cast(f[5] AS INTEGER) AS units_received,
    try_cast(f[6] AS INTEGER) AS units_produced, try_cast(f[7] AS INTEGER) AS units_shipped,
    try_cast(f[8] AS INTEGER) AS closing_stock, lower(f[9]) = 'true' AS reorder_flag,
    try_cast(f[10] AS DECIMAL(6, 2)) AS capacity_utilization_pct
FROM lines ANTI JOIN faults USING (line_id)
