SELECT * FROM (VALUES
    ('customer_address', 'Customer_Address', false, 2, (SELECT count(*) FROM customer_address)),
    ('erp_user', 'ERP_User', false, 3, (SELECT count(*) FROM erp_user)),
    ('fiscal_period', 'Fiscal_Period', false, 4, (SELECT count(*) FROM fiscal_period)),
    ('part_master', 'Part_Master', true, 4, (SELECT count(*) FROM part_master)),
    ('sales_po', 'Sales_PO', true, 9, (SELECT count(*) FROM sales_po)),
    ('sales_po_line', 'Sales_PO_Line', true, 3, (SELECT count(*) FROM sales_po_line)),
    ('sales_po_status', 'Sales_PO_Status', false, 2, (SELECT count(*) FROM sales_po_status)),
    ('sales_po_type', 'Sales_PO_Type', false, 2, (SELECT count(*) FROM sales_po_type)),
    ('sales_price', 'Sales_Price', false, 3, (SELECT count(*) FROM sales_price)),
    ('sales_release', 'Sales_Release', false, 7, (SELECT count(*) FROM sales_release)),
    ('sales_shipper', 'Sales_Shipper', false, 2, (SELECT count(*) FROM sales_shipper)),
    ('sales_shipper_line', 'Sales_Shipper_Line', false, 2, (SELECT count(*) FROM sales_shipper_line))
) AS views(source_table, view_name, critical, column_count, row_count)
