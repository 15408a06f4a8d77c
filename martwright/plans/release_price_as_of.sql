SELECT release_key, coalesce(ship_date, due_date)::DATE AS price_date, effective_date, price, ordered * price AS amount
FROM releases_once r
LEFT JOIN price_rows p
    ON p.line_id = r.line_id AND price IS NOT NULL AND effective_date <= coalesce(ship_date, due_date)::DATE
QUALIFY row_number() OVER (PARTITION BY release_key ORDER BY effective_date DESC, price DESC) = 1
