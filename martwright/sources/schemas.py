"""Schemas of the twelve extracts from the order-management system.

An order has lines; a line has prices and releases (scheduled deliveries); shippers (shipment
documents) reference releases. Keys and quantities arrive as strings, any row may be duplicated, and
any foreign key may be orphaned.
"""

SOURCE_SCHEMAS = {
    "customer_address": "customer_address_no bigint, customer_address_code string",
    "erp_user": "user_no bigint, first_name string, last_name string",
    "fiscal_period": "period_display string, quarter_group int, begin_date date, end_date date",
    "part_master": "part_key string, part_no string, name string, revision string",
    "sales_po": (
        "po_key string, order_no string, po_date timestamp_ntz, po_no string, note string, "
        "po_status_key string, inside_sales bigint, po_type_key bigint, customer_address_no bigint"
    ),
    "sales_po_line": "po_line_key string, po_key string, part_key string",
    "sales_po_status": "po_status_key string, po_status string",
    "sales_po_type": "po_type_key bigint, po_type string",
    "sales_price": "po_line_key string, price double, effective_date date",
    "sales_release": (
        "release_key string, ship_date timestamp_ntz, due_date timestamp_ntz, po_line_key string, "
        "quantity string, quantity_shipped string, update_date timestamp_ntz"
    ),
    "sales_shipper": "shipper_key string, freight_amount double",
    "sales_shipper_line": "shipper_key string, release_key string",
}

SOURCE_COLUMNS = {
    table: tuple(column.split()[0] for column in schema.split(", "))
    for table, schema in SOURCE_SCHEMAS.items()
}

# Columns that timestamp row versions. The load keeps all versions, so it does not require them.
VERSION_COLUMNS = ("update_date", "effective_date")

# Maps each lowercase table name to the temporary view that the load reads.
SOURCE_VIEWS = {
    "customer_address": "Customer_Address",
    "erp_user": "ERP_User",
    "fiscal_period": "Fiscal_Period",
    "part_master": "Part_Master",
    "sales_po": "Sales_PO",
    "sales_po_line": "Sales_PO_Line",
    "sales_po_status": "Sales_PO_Status",
    "sales_po_type": "Sales_PO_Type",
    "sales_price": "Sales_Price",
    "sales_release": "Sales_Release",
    "sales_shipper": "Sales_Shipper",
    "sales_shipper_line": "Sales_Shipper_Line",
}

# Views that need an operator's immediate attention if missing.
CRITICAL_VIEWS = ("Sales_PO", "Sales_PO_Line", "Part_Master")
