SELECT part_id AS part_key, count(*) AS open_releases, sum(open_quantity) AS open_quantity, min(due_date) AS next_due_date
FROM sales
WHERE open_quantity IS NOT NULL AND part_id IS NOT NULL
GROUP BY part_id
