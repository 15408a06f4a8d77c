SELECT DISTINCT customer_address_no AS customer_key, customer_address_code AS ship_to FROM customer_address
