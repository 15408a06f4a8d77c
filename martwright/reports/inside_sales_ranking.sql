SELECT *, (rank() OVER (PARTITION BY order_year ORDER BY amount DESC))::INTEGER AS sales_rank
FROM (
    SELECT year(po_date)::INTEGER AS order_year, user_no, salesperson, count(DISTINCT order_id) AS order_count,
        count(DISTINCT customer_address_no) AS customer_count, round(coalesce(sum(amount), 0), 4) AS amount
    FROM sales
    WHERE po_date IS NOT NULL AND user_no IS NOT NULL
    GROUP BY ALL
)
