SELECT 'dim_customer' AS table_name, count(*) AS row_count FROM {{ dim_customer }}
UNION ALL SELECT 'dim_shipper' AS table_name, count(*) AS row_count FROM {{ dim_shipper }}
UNION ALL SELECT 'dim_po' AS table_name, count(*) AS row_count FROM {{ dim_po }}
UNION ALL SELECT 'dim_part' AS table_name, count(*) AS row_count FROM {{ dim_part }}
UNION ALL SELECT 'dim_release' AS table_name, count(*) AS row_count FROM {{ dim_release }}
UNION ALL SELECT 'fact_sales_release' AS table_name, count(*) AS row_count FROM {{ fact_sales_release }}
