"""End-to-end warehouse pipelines: daily refresh, catalog profiling and the dashboard."""
