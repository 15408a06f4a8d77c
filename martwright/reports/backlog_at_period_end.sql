WITH balances AS (
    SELECT period_display, due_date < end_date AS is_overdue,
        CASE WHEN ship_date < end_date THEN ordered - shipped ELSE ordered END AS balance
    FROM fiscal_period
    LEFT JOIN (SELECT * FROM sales WHERE ordered IS NOT NULL AND shipped IS NOT NULL) ON po_date < end_date
    WHERE end_date IS NOT NULL
)
SELECT period_display AS period, count(*) FILTER (balance > 0) AS open_releases,
    coalesce(sum(balance) FILTER (balance > 0), 0) AS open_quantity,
    coalesce(sum(balance) FILTER (balance > 0 AND is_overdue), 0) AS overdue_quantity
FROM balances
GROUP BY period_display
