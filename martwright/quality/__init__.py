"""Data quality audits of the source extracts and their effect on the load."""
