SELECT DISTINCT r.release_key, update_date, shipper_id AS shipper_key, ship_date, shipped AS quantity_shipped
FROM release_rows r JOIN shipper_line_rows USING (release_id)
WHERE shipped > 0 AND shipper_id IS NOT NULL
