SELECT shipment.shipper_key, freight_amount, release_key
FROM shipper_rows shipment LEFT JOIN shipper_line_rows USING (shipper_id)
