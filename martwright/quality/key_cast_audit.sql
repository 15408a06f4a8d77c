WITH key_columns(table_name, column_name, texts) AS (
    SELECT 'part_master', 'part_key', list(part_key) FROM part_master
    UNION ALL SELECT 'sales_po', 'po_key', list(po_key) FROM sales_po
    UNION ALL SELECT 'sales_po', 'po_status_key', list(po_status_key) FROM sales_po
    UNION ALL SELECT 'sales_po_line', 'po_line_key', list(po_line_key) FROM sales_po_line
    UNION ALL SELECT 'sales_po_line', 'po_key', list(po_key) FROM sales_po_line
    UNION ALL SELECT 'sales_po_line', 'part_key', list(part_key) FROM sales_po_line
    UNION ALL SELECT 'sales_po_status', 'po_status_key', list(po_status_key) FROM sales_po_status
    UNION ALL SELECT 'sales_price', 'po_line_key', list(po_line_key) FROM sales_price
    UNION ALL SELECT 'sales_release', 'release_key', list(release_key) FROM sales_release
    UNION ALL SELECT 'sales_release', 'po_line_key', list(po_line_key) FROM sales_release
    UNION ALL SELECT 'sales_shipper', 'shipper_key', list(shipper_key) FROM sales_shipper
    UNION ALL SELECT 'sales_shipper_line', 'shipper_key', list(shipper_key) FROM sales_shipper_line
    UNION ALL SELECT 'sales_shipper_line', 'release_key', list(release_key) FROM sales_shipper_line
),
classified AS (
    SELECT table_name, column_name, n,
        CASE
            WHEN cells.text IS NULL THEN 'null'
            WHEN cells.text = n::VARCHAR THEN 'plain'
            WHEN n IS NOT NULL THEN 'respelled'
            WHEN regexp_full_match(cells.text, '[\x00-\x20\x7f]*[+-]?[0-9]+[\x00-\x20\x7f]*') THEN 'out_of_range'
            ELSE 'other'
        END AS kind
    FROM (SELECT table_name, column_name, unnest(texts) AS text FROM key_columns) cells
    LEFT JOIN key_numbers ON key_numbers.text = cells.text
)
SELECT table_name, column_name,
    count(*) FILTER (kind = 'null') AS null_rows,
    count(*) FILTER (kind = 'plain') AS plain_rows,
    count(*) FILTER (kind = 'respelled') AS respelled_rows,
    count(*) FILTER (kind = 'out_of_range') AS out_of_range_rows,
    count(*) FILTER (kind = 'other') AS other_rows,
    count(DISTINCT n) AS distinct_numbers
FROM (SELECT table_name, column_name FROM key_columns) LEFT JOIN classified USING (table_name, column_name)
GROUP BY ALL
