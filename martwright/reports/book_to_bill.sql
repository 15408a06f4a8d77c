SELECT *, booked_amount / nullif(billed_amount, 0) AS ratio
FROM (
    SELECT period_display AS period,
        (SELECT coalesce(sum(amount), 0) FROM sales WHERE begin_date <= po_date AND po_date < end_date) AS booked_amount,
        (SELECT coalesce(sum(shipped * price), 0) FROM sales WHERE begin_date <= ship_date AND ship_date < end_date)
            AS billed_amount
    FROM fiscal_period
)
