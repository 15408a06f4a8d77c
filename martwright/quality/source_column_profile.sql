WITH cells AS (
    SELECT 'customer_address' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM customer_address)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'erp_user' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM erp_user)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'fiscal_period' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM fiscal_period)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'part_master' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM part_master)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'sales_po' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM sales_po)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'sales_po_line' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM sales_po_line)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'sales_po_status' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM sales_po_status)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'sales_po_type' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM sales_po_type)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'sales_price' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM sales_price)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'sales_release' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM sales_release)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'sales_shipper' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM sales_shipper)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'sales_shipper_line' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM sales_shipper_line)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
counted AS (SELECT table_name, column_name, value, count(*) AS n FROM cells GROUP BY ALL)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
    count(value) AS distinct_values,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_value_rows,
    CASE WHEN data_type = 'VARCHAR' THEN coalesce(sum(n) FILTER (regexp_full_match(value, ' *')), 0)::BIGINT END
        AS blank_rows,
    CASE WHEN data_type = 'VARCHAR' THEN max(length(value))::INTEGER END AS max_length
FROM information_schema.columns LEFT JOIN counted USING (table_name, column_name)
WHERE table_name IN (
    'customer_address', 'erp_user', 'fiscal_period', 'part_master', 'sales_po', 'sales_po_line', 'sales_po_status',
    'sales_po_type', 'sales_price', 'sales_release', 'sales_shipper', 'sales_shipper_line'
)
GROUP BY table_name, column_name, data_type
