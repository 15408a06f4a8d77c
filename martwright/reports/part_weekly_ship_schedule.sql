SELECT part_id AS part_key,
    coalesce(sum(open_quantity) FILTER (days < 0), 0) AS past_due,
    coalesce(sum(open_quantity) FILTER (days BETWEEN 0 AND 6), 0) AS week_1,
    coalesce(sum(open_quantity) FILTER (days BETWEEN 7 AND 13), 0) AS week_2,
    coalesce(sum(open_quantity) FILTER (days BETWEEN 14 AND 20), 0) AS week_3,
    coalesce(sum(open_quantity) FILTER (days BETWEEN 21 AND 27), 0) AS week_4,
    coalesce(sum(open_quantity) FILTER (days >= 28), 0) AS later,
    coalesce(sum(open_quantity) FILTER (days IS NULL), 0) AS undated
FROM (SELECT *, due_date::DATE - DATE '2025-01-01' AS days FROM sales)
WHERE open_quantity IS NOT NULL AND part_id IS NOT NULL
GROUP BY part_id
