WITH normalized AS (
    SELECT part_id,
        translate(trim(part_no, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS part_no,
        translate(trim(revision, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS revision
    FROM part_rows
),
products AS (
    SELECT *, first_value(revision) OVER (PARTITION BY part_no ORDER BY length(revision) DESC, revision DESC)
        AS newest_revision
    FROM normalized WHERE part_no <> '' AND revision <> ''
)
SELECT part_id AS part_key, part_no, revision, newest_revision,
    count(*) AS open_releases, sum(open_quantity) AS open_quantity
FROM products JOIN sales USING (part_id)
WHERE revision <> newest_revision AND open_quantity IS NOT NULL
GROUP BY ALL
