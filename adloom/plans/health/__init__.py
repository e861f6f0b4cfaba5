"""Data-quality monitoring of the CRM, warehouse and log feeds."""
