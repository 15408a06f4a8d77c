WITH documents AS (SELECT release_id, shipper_id FROM shipper_line_rows SEMI JOIN shipper_rows USING (shipper_id))
SELECT release_key, ship_date, shipped AS quantity_shipped, count(DISTINCT shipper_id) AS shipper_count,
    CASE WHEN shipped > 0 THEN 'undocumented' ELSE 'not_booked' END AS finding
FROM releases_once LEFT JOIN documents USING (release_id)
GROUP BY release_key, ship_date, shipped
HAVING (shipped > 0 AND shipper_count = 0) OR (shipped = 0 AND shipper_count > 0)
