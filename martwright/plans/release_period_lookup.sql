SELECT release_key, update_date, ship_date, period_display AS period, 'Q' || quarter_group AS quarter
FROM sales_release LEFT JOIN fiscal_period ON begin_date <= ship_date AND ship_date < end_date
