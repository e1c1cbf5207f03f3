"""Entry points that run the daily refresh and the dashboard on a landing folder, using a scratch warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridlens.analytics.balance import publish_balance_view
from gridlens.ingest.curated import Curated
from gridlens.ingest.normalize import sort_by_zone_and_time
from gridlens.outcomes import require_success
from gridlens.periods import DASHBOARD_RANGE, INGEST_WINDOW
from gridlens.plans import dashboard
from gridlens.session import run_concurrently
from gridlens.sinks.warehouse import Warehouse
from gridlens.sources.landing import Landing
