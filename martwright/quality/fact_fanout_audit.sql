WITH matches AS (
    SELECT release_key, update_date, copies AS release_rows,
        (SELECT count(*) FROM line_rows x WHERE x.line_id = r.line_id) AS line_rows,
        greatest(1, (SELECT count(*) FROM order_rows x WHERE x.order_id = l.order_id)) AS order_rows,
        greatest(1, (SELECT count(*) FROM {{ dim_customer }} WHERE customer_key = o.customer_address_no)) AS ship_to_rows,
        greatest(1, (SELECT count(*) FROM price_rows x WHERE x.line_id = r.line_id)) AS price_rows,
        greatest(1, (SELECT count(*) FROM fiscal_period WHERE begin_date <= ship_date AND ship_date < end_date))
            AS period_rows,
        greatest(1, (
            SELECT count(*) FROM shipper_line_rows x JOIN shipper_rows USING (shipper_id) WHERE x.release_id = r.release_id
        )) AS shipper_rows
    FROM (SELECT *, count(*) AS copies FROM release_rows GROUP BY ALL) r
    JOIN lines_once l ON l.line_id = r.line_id
    LEFT JOIN orders_once o ON o.order_id = l.order_id
)
SELECT *,
    release_rows * line_rows * order_rows * order_rows * ship_to_rows * price_rows * period_rows * shipper_rows
        AS fact_rows
FROM matches
WHERE fact_rows > 1
