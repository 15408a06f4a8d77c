SELECT release_key, part_id AS part_key, ordered AS quantity_ordered,
    median(ordered) OVER product AS median_quantity, ordered / median_quantity AS ratio
FROM sales
WHERE ordered > 0 AND part_id IS NOT NULL
WINDOW product AS (PARTITION BY part_id)
QUALIFY count(*) OVER product >= 20 AND (ordered > 10 * median_quantity OR 10 * ordered < median_quantity)
