SELECT customer_address_no,
    CASE
        WHEN due_date IS NULL THEN 'undated'
        WHEN overdue <= 0 THEN 'not_due'
        WHEN overdue BETWEEN 1 AND 30 THEN '1-30'
        WHEN overdue BETWEEN 31 AND 60 THEN '31-60'
        WHEN overdue BETWEEN 61 AND 90 THEN '61-90'
        ELSE 'over_90'
    END AS age_band,
    count(*) AS open_releases, sum(open_quantity) AS open_quantity, coalesce(sum(open_quantity * price), 0) AS open_amount
FROM (SELECT *, DATE '2025-01-01' - due_date::DATE AS overdue FROM sales WHERE open_quantity IS NOT NULL)
GROUP BY ALL
