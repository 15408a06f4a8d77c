WITH customers AS (
    SELECT customer_address_no, 'master' AS member_kind FROM customer_address
    UNION SELECT customer_address_no, 'inferred' FROM sales_po ANTI JOIN customer_address USING (customer_address_no)
),
codes AS (
    SELECT customer_address_no, trim(customer_address_code, ' ') AS code, count(*) AS votes
    FROM customer_address
    WHERE code <> ''
    GROUP BY customer_address_no, code
)
SELECT customer_address_no AS customer_key, member_kind, first(code ORDER BY votes DESC, code) AS ship_to,
    count(code) AS ship_to_count
FROM customers LEFT JOIN codes USING (customer_address_no)
WHERE customer_address_no IS NOT NULL
GROUP BY customer_address_no, member_kind
