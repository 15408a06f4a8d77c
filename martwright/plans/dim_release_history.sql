WITH changes AS (
    SELECT * FROM (SELECT DISTINCT * FROM release_rows)
    WINDOW w AS (PARTITION BY release_key ORDER BY update_date)
    QUALIFY row_number() OVER w = 1
        OR ship_date IS DISTINCT FROM lag(ship_date) OVER w
        OR due_date IS DISTINCT FROM lag(due_date) OVER w
        OR ordered IS DISTINCT FROM lag(ordered) OVER w
        OR shipped IS DISTINCT FROM lag(shipped) OVER w
)
SELECT release_key, (row_number() OVER w)::INTEGER AS version_no, ship_date, due_date,
    ordered AS quantity_ordered, shipped AS quantity_shipped,
    update_date AS valid_from, lead(update_date) OVER w AS valid_to, lead(update_date) OVER w IS NULL AS is_current
FROM changes
WINDOW w AS (PARTITION BY release_key ORDER BY update_date)
