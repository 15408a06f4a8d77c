-- The keys of a first load: 0 for the unknown member, then masters and inferred members by product number.
WITH members AS (
    SELECT NULL::INTEGER AS part_id, 0 AS turn, 'unknown' AS member_kind, NULL AS item_no
    UNION ALL SELECT part_id, 1, 'master', item_no FROM part_rows WHERE part_id IS NOT NULL
    UNION ALL SELECT DISTINCT part_id, 2, 'inferred', NULL FROM line_rows ANTI JOIN part_rows USING (part_id)
    WHERE part_id IS NOT NULL
)
SELECT part_id AS part_key, row_number() OVER (ORDER BY turn, part_id) - 1 AS part_sk, member_kind, item_no,
    (SELECT count(*) FROM lines_once l WHERE l.part_id IS NOT DISTINCT FROM m.part_id) AS line_count
FROM members m
