SELECT release_key, coalesce(strftime(ship_date, '%Y-%m'), 'undated') AS ship_month,
    ordered AS quantity_ordered, shipped AS quantity_shipped,
    order_no, note, po_status, po_type, salesperson AS inside_sales, ship_to, item_no
FROM sales
LEFT JOIN part_rows USING (part_id)
LEFT JOIN (
    SELECT customer_address_no, min(customer_address_code) AS ship_to FROM customer_address GROUP BY ALL
) USING (customer_address_no)
