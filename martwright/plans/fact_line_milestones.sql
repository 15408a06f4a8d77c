WITH milestones AS (
    SELECT l.line_id AS po_line_key, l.order_id AS po_key, l.part_id AS part_key, o.customer_address_no,
        o.po_date::DATE AS order_day, count(r.release_key) AS release_count, count(open_quantity) AS open_releases,
        min(due_date)::DATE AS first_due_day, max(due_date)::DATE AS last_due_day,
        (min(ship_date) FILTER (shipped > 0))::DATE AS first_ship_day,
        CASE WHEN count(*) FILTER (shipped >= ordered) = count(*) THEN (max(ship_date) FILTER (shipped > 0))::DATE END
            AS completed_day
    FROM lines_once l
    LEFT JOIN orders_once o ON o.order_id = l.order_id
    LEFT JOIN releases_once r ON r.line_id = l.line_id
    WHERE l.line_id IS NOT NULL
    GROUP BY l.line_id, l.order_id, l.part_id, o.customer_address_no, o.po_date
)
SELECT *, (first_ship_day - order_day)::INTEGER AS days_to_first_shipment,
    (completed_day - order_day)::INTEGER AS days_to_completion
FROM milestones
