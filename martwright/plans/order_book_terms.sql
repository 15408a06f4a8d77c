-- Terms that the definitions of all jobs share. *_rows are source rows with their numbers read;
-- the others count each release, line and order once.
WITH
key_numbers AS (
    SELECT text, TRY_CAST(regexp_extract(text, '^[\x00-\x20\x7f]*([+-]?[0-9]+)[\x00-\x20\x7f]*$', 1) AS INTEGER) AS n
    FROM (
        SELECT unnest([release_key, po_line_key]) FROM sales_release
        UNION SELECT unnest([po_line_key, po_key, part_key]) FROM sales_po_line
        UNION SELECT unnest([po_key, po_status_key]) FROM sales_po
        UNION SELECT unnest([shipper_key, release_key]) FROM sales_shipper_line
        UNION SELECT po_line_key FROM sales_price
        UNION SELECT shipper_key FROM sales_shipper
        UNION SELECT part_key FROM part_master
        UNION SELECT po_status_key FROM sales_po_status
    ) AS keys(text)
),
quantity_numbers AS (
    SELECT text, TRY_CAST(regexp_extract(
        text, '^[\x00-\x20\x7f]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20\x7f]*$', 1
    ) AS DOUBLE) AS n
    FROM (SELECT quantity FROM sales_release UNION SELECT quantity_shipped FROM sales_release) AS quantities(text)
),
release_rows AS (
    SELECT r.*, own.n AS release_id, line.n AS line_id, ordered.n AS ordered, shipped.n AS shipped
    FROM sales_release r
    LEFT JOIN key_numbers own ON own.text = r.release_key
    LEFT JOIN key_numbers line ON line.text = r.po_line_key
    LEFT JOIN quantity_numbers ordered ON ordered.text = r.quantity
    LEFT JOIN quantity_numbers shipped ON shipped.text = r.quantity_shipped
),
line_rows AS (
    SELECT l.*, own.n AS line_id, po.n AS order_id, part.n AS part_id
    FROM sales_po_line l
    LEFT JOIN key_numbers own ON own.text = l.po_line_key
    LEFT JOIN key_numbers po ON po.text = l.po_key
    LEFT JOIN key_numbers part ON part.text = l.part_key
),
status_rows AS (SELECT s.*, n AS status_id FROM sales_po_status s LEFT JOIN key_numbers ON text = po_status_key),
order_rows AS (
    SELECT o.*, own.n AS order_id, status.n AS status_id, s.po_status, t.po_type,
        u.user_no, u.first_name || ' ' || u.last_name AS salesperson
    FROM sales_po o
    LEFT JOIN key_numbers own ON own.text = o.po_key
    LEFT JOIN key_numbers status ON status.text = o.po_status_key
    LEFT JOIN status_rows s ON s.status_id = status.n
    LEFT JOIN sales_po_type t ON t.po_type_key = o.po_type_key
    LEFT JOIN erp_user u ON u.user_no = o.inside_sales
),
price_rows AS (SELECT p.*, n AS line_id FROM sales_price p LEFT JOIN key_numbers ON text = po_line_key),
part_rows AS (
    SELECT p.*, n AS part_id, part_no || '-' || revision AS item_no
    FROM part_master p LEFT JOIN key_numbers ON text = part_key
),
shipper_rows AS (SELECT s.*, n AS shipper_id FROM sales_shipper s LEFT JOIN key_numbers ON text = shipper_key),
shipper_line_rows AS (
    SELECT l.*, shipper.n AS shipper_id, carried.n AS release_id
    FROM sales_shipper_line l
    LEFT JOIN key_numbers shipper ON shipper.text = l.shipper_key
    LEFT JOIN key_numbers carried ON carried.text = l.release_key
),
orders_once AS (SELECT DISTINCT * FROM order_rows),
lines_once AS (
    SELECT l.*, p.price
    FROM (SELECT DISTINCT * FROM line_rows) l
    LEFT JOIN (
        SELECT line_id, price FROM price_rows WHERE price IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY effective_date DESC NULLS LAST, price DESC) = 1
    ) p ON p.line_id = l.line_id
),
releases_once AS (
    SELECT *, CASE WHEN ordered > shipped THEN ordered - shipped END AS open_quantity
    FROM release_rows
    QUALIFY row_number() OVER (PARTITION BY release_key ORDER BY update_date DESC) = 1
),
-- Each current release that matches a line, with its order if it has one, its price and its one period.
sales AS (
    SELECT r.release_key, r.release_id, r.ship_date, r.due_date, r.ordered, r.shipped, r.open_quantity,
        l.line_id, l.order_id, l.part_id, l.price, r.ordered * l.price AS amount,
        o.po_key IS NOT NULL AS has_order, o.po_date, o.customer_address_no, o.po_status, o.po_type,
        o.user_no, o.salesperson, o.order_no, o.note,
        p.period_display AS period, 'Q' || p.quarter_group AS quarter
    FROM releases_once r
    JOIN lines_once l ON l.line_id = r.line_id
    LEFT JOIN orders_once o ON o.order_id = l.order_id
    LEFT JOIN fiscal_period p ON p.begin_date <= r.ship_date AND r.ship_date < p.end_date
    QUALIFY row_number() OVER (PARTITION BY r.release_key ORDER BY p.period_display) = 1
)
