SELECT CASE grouping(fiscal_year, quarter, period)
        WHEN 0 THEN 'period' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total'
    END AS level,
    fiscal_year, quarter, period, count(*) AS release_count,
    coalesce(sum(ordered), 0) AS quantity_ordered, coalesce(sum(shipped), 0) AS quantity_shipped,
    coalesce(sum(ordered - shipped), 0) AS quantity_remaining, coalesce(sum(amount), 0) AS amount
FROM (SELECT *, substr(period, 1, 4) AS fiscal_year FROM sales)
GROUP BY ROLLUP (fiscal_year, quarter, period)
HAVING count(*) > 0
