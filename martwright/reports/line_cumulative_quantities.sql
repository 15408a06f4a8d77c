SELECT release_key, line_id AS po_line_key, row_number() OVER schedule AS sequence_no,
    sum(coalesce(ordered, 0)) OVER schedule AS cum_ordered, sum(coalesce(shipped, 0)) OVER schedule AS cum_shipped,
    cum_ordered - cum_shipped AS cum_behind
FROM releases_once
WHERE line_id IS NOT NULL
WINDOW schedule AS (PARTITION BY line_id ORDER BY due_date NULLS LAST, release_key)
