WITH keys(table_name, key_number, row_count, variant_count) AS (
    SELECT 'sales_release', release_id::BIGINT, count(*),
        count(DISTINCT row(ship_date, due_date, po_line_key, quantity, quantity_shipped, update_date))
    FROM release_rows GROUP BY release_id
    UNION ALL
    SELECT 'sales_po_line', line_id::BIGINT, count(*),
        count(DISTINCT row(po_key, part_key))
    FROM line_rows GROUP BY line_id
    UNION ALL
    SELECT 'sales_po', order_id::BIGINT, count(*),
        count(DISTINCT row(order_no, po_date, po_no, note, po_status_key, inside_sales, po_type_key, customer_address_no))
    FROM order_rows GROUP BY order_id
    UNION ALL
    SELECT 'sales_price', line_id::BIGINT, count(*),
        count(DISTINCT row(price, effective_date))
    FROM price_rows GROUP BY line_id
    UNION ALL
    SELECT 'sales_shipper', shipper_id::BIGINT, count(*),
        count(DISTINCT row(freight_amount))
    FROM shipper_rows GROUP BY shipper_id
    UNION ALL
    SELECT 'customer_address', customer_address_no::BIGINT, count(*),
        count(DISTINCT row(customer_address_code))
    FROM customer_address GROUP BY customer_address_no
)
SELECT *, variant_count > 1 AS conflicting FROM keys WHERE key_number IS NOT NULL AND row_count > 1
