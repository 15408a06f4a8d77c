SELECT po_key, order_no, po_date AS "Order_Date", po_no AS customer_po, note,
    po_status AS "PO_Status", salesperson AS "Inside_Sales", po_type
FROM order_rows
