"""Reports on sales, customers, products, backlog, deliveries and freight.

All reports count each release once, using its latest version. Unless stated otherwise, a release's
amount is its quantity times its line's latest price, and unparseable quantities are excluded from totals.
"""

from datetime import date

# Default as-of date for the backlog and delivery reports.
REPORT_DAY = date(2025, 1, 1)
