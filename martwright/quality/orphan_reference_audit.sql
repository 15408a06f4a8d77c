WITH pointers(child_table, child_column, numbers, found) AS (
    SELECT 'sales_release', 'po_line_key', list(line_id), list(line_id IN (SELECT p.line_id FROM line_rows p))
    FROM release_rows
    UNION ALL
    SELECT 'sales_price', 'po_line_key', list(line_id), list(line_id IN (SELECT p.line_id FROM line_rows p))
    FROM price_rows
    UNION ALL
    SELECT 'sales_po_line', 'po_key', list(order_id), list(order_id IN (SELECT p.order_id FROM order_rows p))
    FROM line_rows
    UNION ALL
    SELECT 'sales_po_line', 'part_key', list(part_id), list(part_id IN (SELECT p.part_id FROM part_rows p))
    FROM line_rows
    UNION ALL
    SELECT 'sales_shipper_line', 'shipper_key', list(shipper_id), list(shipper_id IN (SELECT p.shipper_id FROM shipper_rows p))
    FROM shipper_line_rows
    UNION ALL
    SELECT 'sales_shipper_line', 'release_key', list(release_id), list(release_id IN (SELECT p.release_id FROM release_rows p))
    FROM shipper_line_rows
    UNION ALL
    SELECT 'sales_po', 'po_status_key', list(status_id), list(status_id IN (SELECT p.status_id FROM status_rows p))
    FROM order_rows
    UNION ALL
    SELECT 'sales_po', 'po_type_key', list(po_type_key), list(po_type_key IN (SELECT p.po_type_key FROM sales_po_type p))
    FROM sales_po
    UNION ALL
    SELECT 'sales_po', 'inside_sales', list(inside_sales), list(inside_sales IN (SELECT p.user_no FROM erp_user p))
    FROM sales_po
    UNION ALL
    SELECT 'sales_po', 'customer_address_no', list(customer_address_no), list(customer_address_no IN (SELECT p.customer_address_no FROM customer_address p))
    FROM sales_po
),
children AS (SELECT child_table, child_column, true AS is_row, unnest(numbers) AS n, unnest(found) AS found FROM pointers)
SELECT child_table, child_column,
    count(*) FILTER (is_row AND n IS NULL) AS unusable_rows,
    count(n) FILTER (found) AS matched_rows,
    count(n) FILTER (found IS NOT TRUE) AS orphan_rows,
    count(DISTINCT n) FILTER (found IS NOT TRUE) AS orphan_keys
FROM (SELECT child_table, child_column FROM pointers) LEFT JOIN children USING (child_table, child_column)
GROUP BY ALL
