WITH days AS (
    SELECT ship_date::DATE AS ship_day, count(*) AS release_rows, count(DISTINCT release_key) AS release_count
    FROM sales_release WHERE ship_date IS NOT NULL GROUP BY ALL
)
SELECT ship_day, count(period_display) AS period_count,
    string_agg(period_display, ',' ORDER BY period_display) AS periods, release_rows, release_count
FROM days LEFT JOIN fiscal_period ON begin_date <= ship_day AND ship_day < end_date
GROUP BY ALL
HAVING period_count <> 1
