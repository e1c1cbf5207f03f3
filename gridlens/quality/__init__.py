"""Data quality audits for raw source data and curated tables."""
