WITH RECURSIVE
links AS (
    SELECT DISTINCT shipper_id, order_id FROM shipper_line_rows JOIN sales USING (release_id)
    WHERE shipper_id IS NOT NULL AND has_order
),
neighbours AS (SELECT DISTINCT a.order_id AS a, b.order_id AS b FROM links a JOIN links b USING (shipper_id)),
reach(start, reached) AS (
    SELECT order_id, order_id FROM orders_once WHERE order_id IS NOT NULL
    UNION
    SELECT start, b FROM reach JOIN neighbours ON a = reached WHERE b > start
),
grouped AS (SELECT reached AS order_id, min(start) AS group_id FROM reach GROUP BY reached),
sizes AS (
    SELECT group_id, count(DISTINCT order_id) AS group_size, count(DISTINCT shipper_id) AS shipper_count
    FROM grouped LEFT JOIN links USING (order_id) GROUP BY group_id
)
SELECT order_id AS po_key, group_id, group_size, shipper_count FROM grouped JOIN sizes USING (group_id)
