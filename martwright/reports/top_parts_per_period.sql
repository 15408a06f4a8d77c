SELECT period, (row_number() OVER (PARTITION BY period ORDER BY amount DESC, part_id))::INTEGER AS part_rank,
    part_id AS part_key, item_no, quantity_ordered, amount
FROM (
    SELECT period, part_id, item_no,
        coalesce(sum(ordered), 0) AS quantity_ordered, round(coalesce(sum(amount), 0), 4) AS amount
    FROM sales JOIN part_rows USING (part_id)
    WHERE period IS NOT NULL
    GROUP BY ALL
)
QUALIFY part_rank <= 10
