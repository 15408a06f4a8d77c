SELECT customer_address_no, upper(regexp_replace(customer_address_code, '[\t-\r ]', '', 'g')) AS normal_code,
    count(DISTINCT customer_address_code) AS spellings, min(customer_address_code) AS first_spelling,
    count(DISTINCT order_id) AS order_count
FROM customer_address LEFT JOIN orders_once USING (customer_address_no)
WHERE customer_address_no IS NOT NULL
GROUP BY customer_address_no, normal_code
HAVING spellings > 1
