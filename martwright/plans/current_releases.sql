SELECT release_key, ship_date, due_date, po_line_key,
    ordered AS quantity_ordered, shipped AS quantity_shipped, update_date
FROM releases_once
