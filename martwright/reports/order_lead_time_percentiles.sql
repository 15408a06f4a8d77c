WITH lead_times AS (
    SELECT po_type, year(ship_date)::INTEGER AS ship_year, (ship_date::DATE - po_date::DATE)::INTEGER AS days
    FROM sales WHERE shipped > 0
),
ranked AS (
    SELECT *, 100 * count(*) OVER (PARTITION BY po_type, ship_year ORDER BY days) AS reached,
        count(*) OVER (PARTITION BY po_type, ship_year) AS n
    FROM lead_times WHERE days >= 0
)
SELECT po_type, ship_year, count(*) AS release_count, avg(days) AS mean_days,
    min(days) FILTER (reached >= 50 * n) AS p50_days, min(days) FILTER (reached >= 90 * n) AS p90_days,
    min(days) FILTER (reached >= 99 * n) AS p99_days, max(days) AS max_days
FROM ranked
GROUP BY po_type, ship_year
