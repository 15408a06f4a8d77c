SELECT 'dim_customer' AS table_name, count(*) AS row_count,
    count(DISTINCT customer_key) AS distinct_keys, count(*) - count(customer_key) AS null_keys
FROM {{ dim_customer }}
UNION ALL
SELECT 'dim_shipper' AS table_name, count(*) AS row_count,
    count(DISTINCT shipper_key) AS distinct_keys, count(*) - count(shipper_key) AS null_keys
FROM {{ dim_shipper }}
UNION ALL
SELECT 'dim_po' AS table_name, count(*) AS row_count,
    count(DISTINCT po_key) AS distinct_keys, count(*) - count(po_key) AS null_keys
FROM {{ dim_po }}
UNION ALL
SELECT 'dim_part' AS table_name, count(*) AS row_count,
    count(DISTINCT part_key) AS distinct_keys, count(*) - count(part_key) AS null_keys
FROM {{ dim_part }}
UNION ALL
SELECT 'dim_release' AS table_name, count(*) AS row_count,
    count(DISTINCT release_key) AS distinct_keys, count(*) - count(release_key) AS null_keys
FROM {{ dim_release }}
