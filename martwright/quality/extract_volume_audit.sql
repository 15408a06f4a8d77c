WITH every_day AS (
    SELECT unnest(generate_series(
        min(update_date)::DATE, greatest(max(update_date)::DATE, DATE '2024-12-31'), INTERVAL 1 DAY
    ))::DATE AS update_day
    FROM sales_release
),
days AS (
    SELECT update_day, count(update_date) AS row_count
    FROM every_day LEFT JOIN sales_release ON update_date::DATE = update_day
    GROUP BY update_day
)
SELECT update_day, row_count, median(row_count) OVER same_weekday AS usual_rows,
    CASE
        WHEN coalesce(usual_rows, 0) = 0 THEN 'unjudged'
        WHEN row_count = 0 THEN 'missing'
        WHEN row_count * 2 <= usual_rows THEN 'low'
        WHEN row_count >= usual_rows * 2 THEN 'high'
        ELSE 'usual'
    END AS finding
FROM days
WINDOW same_weekday AS (PARTITION BY isodow(update_day) ORDER BY update_day ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
