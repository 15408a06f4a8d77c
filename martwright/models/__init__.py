"""Models trained on the order book. Each trains only on data available before a cutoff date."""
