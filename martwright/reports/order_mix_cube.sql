SELECT CASE grouping(po_type, po_status)
        WHEN 0 THEN 'both' WHEN 1 THEN 'type' WHEN 2 THEN 'status' ELSE 'total'
    END AS level,
    po_type, po_status, count(*) AS release_count, count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_address_no) AS customer_count, coalesce(sum(amount), 0) AS amount
FROM sales
WHERE has_order
GROUP BY CUBE (po_type, po_status)
HAVING count(*) > 0
