"""Ingestion jobs that transform raw data into curated tables."""
