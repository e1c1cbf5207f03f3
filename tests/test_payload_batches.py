"""Test the size limit on Arrow batches of JSON payloads sent to Python workers."""

from __future__ import annotations

from pyspark.sql.functions import format_string, lit, repeat

from gridlens.quality.deliveries import audit_responses
from gridlens.session import ARROW_BYTES_SETTING, limit_arrow_batches
from tests.builders import collect_rows


def test_arrow_batch_size_is_bounded_for_large_payloads(spark):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield batch.from_pydict({"size": [batch.nbytes]})

    spark.conf.unset(ARROW_BYTES_SETTING)
    payload = format_string(
        '[{"datetime": "2026-01-01", "id": %d, "note": "%s"}]',
        "id",
        repeat(lit("x"), 10**5),
    )
    metadata_exprs = [
        "id AS response_id",
        "id AS zone_id",
        "'solar_pv' AS feed",
        "200 AS http_status",
    ]
    responses_df = (
        spark.range(300, numPartitions=1)
        .withColumn("payload", payload)
        .selectExpr(*metadata_exprs, "payload")
    )
    assert (
        collect_rows(audit_responses(responses_df), "shape", "record_count")
        == [("array", 1)] * 300
    )
    assert (
        max(collect_rows(responses_df.mapInArrow(measure_batch_sizes, "size long")))[0]
        < 5 * 2**20
    )


def test_limit_arrow_batches_preserves_existing_lower_limit(spark):
    spark.conf.set(ARROW_BYTES_SETTING, "1m")
    try:
        limit_arrow_batches(spark, 2 * 2**20)
        assert spark.conf.get(ARROW_BYTES_SETTING) == "1m"
    finally:
        spark.conf.unset(ARROW_BYTES_SETTING)
