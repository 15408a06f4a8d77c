WITH products AS (
    SELECT part_id, round(sum(amount), 4) AS amount, round(sum(amount), 4)::DECIMAL(30, 4) AS exact
    FROM sales WHERE part_id IS NOT NULL GROUP BY part_id
),
ranked AS (
    SELECT *, row_number() OVER best_first AS part_rank, sum(exact) OVER best_first AS so_far, sum(exact) OVER () AS overall
    FROM products WHERE amount > 0
    WINDOW best_first AS (ORDER BY amount DESC, part_id)
)
SELECT part_id AS part_key, amount, part_rank, so_far / overall AS cumulative_share,
    CASE WHEN so_far - exact < 0.8 * overall THEN 'A' WHEN so_far - exact < 0.95 * overall THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
