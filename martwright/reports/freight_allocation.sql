WITH carried AS (
    SELECT DISTINCT shipper_id, r.release_key, CASE WHEN shipped > 0 THEN shipped ELSE 0 END AS weight
    FROM shipper_line_rows JOIN releases_once r USING (release_id)
)
SELECT shipper_key, release_key,
    CASE WHEN sum(weight) OVER shipment > 0 THEN weight / sum(weight) OVER shipment ELSE 1 / count(*) OVER shipment END
        AS share,
    share * freight_amount AS freight
FROM (SELECT DISTINCT * FROM shipper_rows) LEFT JOIN carried USING (shipper_id)
WINDOW shipment AS (PARTITION BY shipper_key)
