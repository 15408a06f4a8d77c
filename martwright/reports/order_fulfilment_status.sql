SELECT o.po_key, o.po_status, count(DISTINCT l.po_line_key) AS line_count, count(release_key) AS release_count,
    count(r.open_quantity) AS open_releases, coalesce(sum(r.open_quantity), 0) AS open_quantity,
    min(due_date) FILTER (r.open_quantity IS NOT NULL) AS next_due_date,
    CASE
        WHEN count(release_key) = 0 THEN 'empty'
        WHEN count(ordered + shipped) < count(release_key) THEN 'unknown'
        WHEN count(r.open_quantity) = 0 THEN 'complete'
        WHEN max(shipped) > 0 THEN 'partial'
        ELSE 'unshipped'
    END AS fulfilment
FROM orders_once o
LEFT JOIN lines_once l ON l.order_id = o.order_id
LEFT JOIN releases_once r ON r.line_id = l.line_id
GROUP BY o.po_key, o.po_status
