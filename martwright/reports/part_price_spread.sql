SELECT part_id AS part_key, year(po_date)::INTEGER AS order_year, count(*) AS line_count,
    count(DISTINCT customer_address_no) AS customer_count,
    min(price) AS min_price, median(price) AS median_price, max(price) AS max_price,
    first(customer_address_no ORDER BY price, customer_address_no) AS cheapest_customer
FROM lines_once JOIN orders_once USING (order_id)
WHERE price > 0 AND part_id IS NOT NULL AND po_date IS NOT NULL AND customer_address_no IS NOT NULL
GROUP BY part_id, order_year
HAVING customer_count > 1
