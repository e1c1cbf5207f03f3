"""Incremental jobs that merge new and late-arriving data into stored tables without a full reload."""
