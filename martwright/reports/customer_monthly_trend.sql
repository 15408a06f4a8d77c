WITH months AS (
    SELECT customer_address_no, date_trunc('month', ship_date)::DATE AS ship_month, coalesce(sum(amount), 0) AS amount
    FROM sales
    WHERE ship_date IS NOT NULL AND customer_address_no IS NOT NULL
    GROUP BY ALL
)
SELECT m.customer_address_no, m.ship_month, m.amount,
    sum(e.amount) FILTER (year(e.ship_month) = year(m.ship_month)) AS year_to_date,
    sum(e.amount) FILTER (date_diff('month', e.ship_month, m.ship_month) <= 2) AS trailing_three,
    sum(e.amount) FILTER (date_diff('month', e.ship_month, m.ship_month) = 12) AS prior_year_amount
FROM months m JOIN months e ON e.customer_address_no = m.customer_address_no AND e.ship_month <= m.ship_month
GROUP BY ALL
