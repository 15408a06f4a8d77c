SELECT release_key, line_id AS po_line_key, order_id AS po_key, part_id AS part_key, customer_address_no,
    ship_date, period, ordered AS quantity_ordered, shipped AS quantity_shipped,
    ordered - shipped AS quantity_remaining, price, amount, coalesce(shippers, 0) AS shipper_count
FROM sales
LEFT JOIN (
    SELECT release_id, count(DISTINCT shipper_id) AS shippers FROM shipper_line_rows GROUP BY release_id
) USING (release_id)
