WITH linked AS (
    SELECT *, price IS NOT NULL AS has_price,
        EXISTS (FROM customer_address c WHERE c.customer_address_no = s.customer_address_no) AS has_customer,
        EXISTS (FROM part_rows p WHERE p.part_id = s.part_id) AS has_product
    FROM sales s
)
SELECT period, has_order, has_customer, has_product, has_price, count(*) AS release_count,
    coalesce(sum(ordered), 0) AS quantity_ordered, coalesce(sum(amount), 0) AS amount
FROM linked
GROUP BY period, has_order, has_customer, has_product, has_price
