WITH daily AS (
    SELECT line_id, effective_date, max(price) AS price
    FROM price_rows
    WHERE line_id IS NOT NULL AND effective_date IS NOT NULL AND price IS NOT NULL
    GROUP BY line_id, effective_date
),
changes AS (
    SELECT * FROM daily QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY line_id ORDER BY effective_date)
)
SELECT line_id AS po_line_key, (row_number() OVER w)::INTEGER AS version_no, price, effective_date AS valid_from,
    lead(effective_date) OVER w AS valid_to, lead(effective_date) OVER w IS NULL AS is_current
FROM changes
WINDOW w AS (PARTITION BY line_id ORDER BY effective_date)
