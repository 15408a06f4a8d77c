WITH newest AS (
    SELECT * FROM price_rows WHERE line_id IS NOT NULL AND price IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY line_id ORDER BY effective_date DESC NULLS LAST) = 1
),
quantities AS (SELECT line_id, sum(ordered) AS quantity FROM releases_once GROUP BY line_id)
SELECT line_id AS po_line_key, effective_date, count(DISTINCT price) AS price_count,
    min(price) AS lowest_price, max(price) AS highest_price, coalesce(any_value(quantity), 0) AS quantity_ordered,
    quantity_ordered * (highest_price - lowest_price) AS amount_at_stake
FROM newest LEFT JOIN quantities USING (line_id)
GROUP BY line_id, effective_date
HAVING price_count > 1
