SELECT customer_address_no, year(ship_date)::INTEGER AS ship_year, count(*) AS release_count,
    coalesce(sum(shipped * price), 0) AS shipped_amount, coalesce(sum(allocated), 0) AS freight,
    CASE WHEN round(shipped_amount, 4) > 0 THEN freight / shipped_amount END AS freight_share
FROM sales
JOIN (SELECT release_key, sum(freight) AS allocated FROM {{ freight_allocation }} GROUP BY ALL) USING (release_key)
WHERE customer_address_no IS NOT NULL AND ship_date IS NOT NULL
GROUP BY customer_address_no, ship_year
