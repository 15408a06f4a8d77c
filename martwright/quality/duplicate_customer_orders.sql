WITH numbered AS (SELECT *, upper(regexp_replace(po_no, '[^A-Za-z0-9]', '', 'g')) AS normal_no FROM orders_once)
SELECT po_key, customer_address_no, normal_no,
    count(*) OVER (PARTITION BY customer_address_no, normal_no) AS group_size,
    first_value(po_key) OVER (PARTITION BY customer_address_no, normal_no ORDER BY po_date NULLS LAST, po_key)
        AS first_po_key
FROM numbered
WHERE customer_address_no IS NOT NULL AND regexp_matches(normal_no, '[0-9]')
QUALIFY group_size > 1
