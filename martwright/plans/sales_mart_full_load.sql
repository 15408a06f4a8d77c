SELECT 'dim_customer' AS table_name, 1 AS load_order, count(*) AS row_count, count(DISTINCT t) AS distinct_rows
FROM {{ dim_customer }} t
UNION ALL
SELECT 'dim_shipper' AS table_name, 2 AS load_order, count(*) AS row_count, count(DISTINCT t) AS distinct_rows
FROM {{ dim_shipper }} t
UNION ALL
SELECT 'dim_po' AS table_name, 3 AS load_order, count(*) AS row_count, count(DISTINCT t) AS distinct_rows
FROM {{ dim_po }} t
UNION ALL
SELECT 'dim_part' AS table_name, 4 AS load_order, count(*) AS row_count, count(DISTINCT t) AS distinct_rows
FROM {{ dim_part }} t
UNION ALL
SELECT 'dim_release' AS table_name, 5 AS load_order, count(*) AS row_count, count(DISTINCT t) AS distinct_rows
FROM {{ dim_release }} t
UNION ALL
SELECT 'fact_sales_release' AS table_name, 6 AS load_order, count(*) AS row_count, count(DISTINCT t) AS distinct_rows
FROM {{ fact_sales_release }} t
