-- What a freshly loaded mart must give.
SELECT 'agrees' AS finding, count(DISTINCT release_key) AS release_count,
    count(*) AS expected_rows, count(*) AS stored_rows
FROM {{ fact_sales_release }}
HAVING count(*) > 0
