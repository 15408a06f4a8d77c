SELECT release_key, ship_date, due_date, po_line_key, quantity, quantity_shipped, update_date,
    CASE
        WHEN release_id IS NULL THEN 'bad_release_key'
        WHEN line_id IS NULL THEN 'bad_line_key'
        WHEN NOT EXISTS (FROM line_rows l WHERE l.line_id = r.line_id) THEN 'unknown_line'
        WHEN ordered IS NULL OR shipped IS NULL THEN 'bad_quantity'
        WHEN ship_date IS NOT NULL
            AND NOT EXISTS (FROM fiscal_period WHERE begin_date <= ship_date AND ship_date < end_date) THEN 'no_period'
    END AS reason
FROM release_rows r
WHERE reason IS NOT NULL
