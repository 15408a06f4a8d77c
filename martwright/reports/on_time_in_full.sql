WITH due AS (
    SELECT *, shipped > 0 AND ship_date::DATE <= due_date::DATE AS punctual, shipped >= ordered AS complete
    FROM sales
    WHERE due_date < DATE '2025-01-01' AND ordered > 0 AND shipped IS NOT NULL AND customer_address_no IS NOT NULL
)
SELECT customer_address_no, year(due_date)::INTEGER AS due_year, count(*) AS due_releases,
    count(*) FILTER (punctual) AS on_time, count(*) FILTER (complete) AS in_full,
    count(*) FILTER (punctual AND complete) AS on_time_in_full, on_time_in_full / due_releases AS rate
FROM due
GROUP BY customer_address_no, due_year
