"""Data quality reports and audits of retained, dropped and invalid data in the preparation."""
