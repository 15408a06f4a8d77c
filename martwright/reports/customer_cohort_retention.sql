WITH placed AS (
    SELECT customer_address_no, po_date,
        date_trunc('quarter', min(po_date) OVER (PARTITION BY customer_address_no))::DATE AS cohort_quarter
    FROM orders_once
    WHERE customer_address_no IS NOT NULL AND po_date IS NOT NULL
),
cohorts AS (SELECT cohort_quarter, count(DISTINCT customer_address_no) AS cohort_size FROM placed GROUP BY ALL)
SELECT cohort_quarter,
    ((year(po_date) - year(cohort_quarter)) * 4 + quarter(po_date) - quarter(cohort_quarter))::INTEGER AS quarters_since,
    count(*) AS order_count, count(DISTINCT customer_address_no) AS active_customers,
    cohort_size, active_customers / cohort_size AS retention
FROM placed JOIN cohorts USING (cohort_quarter)
GROUP BY cohort_quarter, quarters_since, cohort_size
