WITH days AS (
    SELECT ship_date::DATE AS calendar_day FROM sales_release
    UNION SELECT due_date::DATE FROM sales_release
    UNION SELECT po_date::DATE FROM sales_po
)
SELECT calendar_day, year(calendar_day)::INTEGER AS calendar_year, month(calendar_day)::INTEGER AS calendar_month,
    isodow(calendar_day)::INTEGER AS iso_weekday, substr(period_display, 1, 4) AS fiscal_year,
    'Q' || quarter_group AS quarter, period_display AS period
FROM days LEFT JOIN fiscal_period ON begin_date <= calendar_day AND calendar_day < end_date
WHERE calendar_day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY calendar_day ORDER BY period_display) = 1
