"""Log-level client exports and reports on the enriched log."""
