"""Structured Streaming jobs that incrementally update warehouse tables as data arrives.

Readings can arrive weeks late and must still be included, so no watermark could finalize an hourly window, and
Spark's state store would grow without bound. These jobs therefore keep their state in the tables themselves:
each micro-batch is aggregated, then merged into the affected tiles. The result does not depend on arrival
order, batch boundaries or restarts.
"""
