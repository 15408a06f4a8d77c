WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY part_id) AS part_orders
    FROM (SELECT DISTINCT order_id, part_id FROM line_rows WHERE order_id IS NOT NULL AND part_id IS NOT NULL)
)
SELECT a.part_id AS part_a, b.part_id AS part_b, count(*) AS pair_orders,
    a.part_orders AS orders_a, b.part_orders AS orders_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM members) / (a.part_orders * b.part_orders) AS lift
FROM members a JOIN members b ON a.order_id = b.order_id AND a.part_id < b.part_id
GROUP BY a.part_id, b.part_id, a.part_orders, b.part_orders
HAVING count(*) >= 3
