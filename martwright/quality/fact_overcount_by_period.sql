WITH
multiplied AS (SELECT "Period" AS period, count(*) AS n, sum(amount) AS amount FROM {{ fact_sales_release }} GROUP BY ALL),
once AS (SELECT period, count(*) AS n, sum(amount) AS amount FROM sales GROUP BY ALL)
SELECT coalesce(m.period, o.period) AS period,
    coalesce(m.n, 0) AS fact_rows, coalesce(m.amount, 0) AS fact_amount,
    coalesce(o.n, 0) AS release_count, coalesce(o.amount, 0) AS release_amount,
    fact_amount / nullif(release_amount, 0) AS overcount_factor
FROM multiplied m FULL JOIN once o ON m.period IS NOT DISTINCT FROM o.period
