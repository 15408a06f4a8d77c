WITH shipments AS (SELECT release_id, s.shipper_key FROM shipper_rows s JOIN shipper_line_rows USING (shipper_id))
SELECT placed.po_key, part.part_key, buyer.customer_key AS customer_address_no, shipments.shipper_key, r.release_key,
    ordered AS "Quantity_Ordered", shipped AS "Quantity_Shipped", ordered - shipped AS "Quantity_Remaining",
    price AS "Price", ordered * price AS amount, ship_date, due_date AS customer_due_date,
    period_display AS "Period", 'Q' || quarter_group AS "Quarter"
FROM release_rows r
JOIN line_rows l ON l.line_id = r.line_id
LEFT JOIN shipments ON shipments.release_id = r.release_id
LEFT JOIN price_rows ON price_rows.line_id = l.line_id
LEFT JOIN part_rows part ON part.part_id = l.part_id
LEFT JOIN order_rows placed ON placed.order_id = l.order_id
LEFT JOIN order_rows billed ON billed.order_id = l.order_id
LEFT JOIN {{ dim_customer }} buyer ON buyer.customer_key = billed.customer_address_no
LEFT JOIN fiscal_period ON begin_date <= ship_date AND ship_date < end_date
