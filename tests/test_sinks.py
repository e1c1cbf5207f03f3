"""Test the warehouse, tiled tables, CSV exports and replication, with a focus on failure recovery."""

from __future__ import annotations

import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, lit, spark_partition_id

from gridlens.outcomes import Action
from gridlens.sinks import replica
from gridlens.sinks.tiles import ZONES_PER_BUCKET, Batch, Tile, TiledTable
from gridlens.sinks.warehouse import Warehouse
from tests.builders import at, make_df, local_path, collect_rows, collect_sorted_rows

PARTITIONED_SCHEMA = "feed string, day int, value int"
TIME_SERIES_SCHEMA = "zone_id bigint, ts timestamp, amount bigint"
MONDAY_TILE = Tile(day=20514, bucket=0)


def inject_failure(rows):
    """Return a DataFrame with the same schema that fails mid-job when evaluated."""
    return rows.repartition(4).filter(assert_true(spark_partition_id() < 0).isNull())


def add_up(rows):
    return rows.groupBy("zone_id", "ts").agg(F.sum("amount").alias("amount"))


def test_table_can_be_overwritten_from_itself_with_new_schema(spark, warehouse):
    first_outcome = warehouse.replace("numbers", spark.range(3))
    for _ in range(3):
        last_outcome = warehouse.replace(
            "numbers",
            warehouse.read("numbers").selectExpr("id * 2 AS id", "'x' AS `odd, name`"),
        )
    assert (first_outcome.action, first_outcome.rows, last_outcome.action) == (
        Action.LOADED,
        3,
        Action.REBUILT,
    )
    assert collect_sorted_rows(warehouse.read("numbers")) == [
        (0, "x"),
        (8, "x"),
        (16, "x"),
    ]
    assert len(list(local_path(warehouse.folder("tables", "numbers")).iterdir())) == 2


def test_failed_write_preserves_existing_table_and_creates_no_new_table(
    spark, warehouse
):
    warehouse.replace("old", spark.range(2))
    for table in ("old", "new"):
        with pytest.raises(PySparkException):
            warehouse.replace(table, inject_failure(spark.range(100)))
    assert warehouse.tables() == ["old"]
    assert collect_sorted_rows(warehouse.read("old")) == [(0,), (1,)]


def test_interrupted_table_swap_is_rolled_back_on_warehouse_init(spark, warehouse):
    warehouse.replace("numbers", spark.range(2))
    spark.sql(
        f"ALTER TABLE {warehouse.qualified('numbers')} RENAME TO {warehouse.qualified('numbers__retired')}"
    )
    assert (
        Warehouse(spark, warehouse.database, warehouse.location).read("numbers").count()
        == 2
    )


def test_view_reflects_table_overwrite_and_is_not_listed_as_table(spark, warehouse):
    warehouse.replace("numbers", spark.range(2))
    warehouse.create_view(
        "total", f"SELECT sum(id) AS total FROM {warehouse.qualified('numbers')}"
    )
    assert collect_rows(warehouse.read("total")) == [(1,)]
    warehouse.replace("numbers", spark.range(5))
    assert collect_rows(warehouse.read("total")) == [(10,)]
    assert warehouse.tables() == ["numbers"]


def test_append_keeps_existing_rows_and_aligns_columns_by_name(spark, warehouse):
    warehouse.replace("pairs", make_df(spark, "a int, b int", (1, 2)))
    assert (
        warehouse.append("pairs", make_df(spark, "b int, a int", (2, 1), (4, 3))).rows
        == 2
    )
    assert collect_sorted_rows(warehouse.read("pairs")) == [(1, 2), (1, 2), (3, 4)]


def test_partition_overwrite_changes_only_written_and_cleared_partitions(
    spark, warehouse
):
    def write_and_collect(*rows, **options):
        warehouse.replace_partitions(
            "parts",
            make_df(spark, PARTITIONED_SCHEMA, *rows),
            ["feed", "day"],
            **options,
        )
        return collect_sorted_rows(warehouse.read("parts"), "feed", "day", "value")

    write_and_collect(("a", 1, 0), ("a", 2, 0), ("b", 1, 0), ("c", 1, 0))
    unchanged_files = [
        path for path in warehouse.read("parts").inputFiles() if "feed=b" in path
    ]
    assert write_and_collect(("a", 1, 1), also_clear=[("c", "1")]) == [
        ("a", 1, 1),
        ("a", 2, 0),
        ("b", 1, 0),
    ]
    assert write_and_collect(("a", 1, 2), ("c", 1, 2), whole_branches=True) == [
        ("a", 1, 2),
        ("b", 1, 0),
        ("c", 1, 2),
    ]
    assert unchanged_files and set(unchanged_files) < set(
        warehouse.read("parts").inputFiles()
    )


def test_rejects_write_mode_incompatible_with_table_layout(spark, warehouse):
    df = make_df(spark, PARTITIONED_SCHEMA, ("a", 1, 0))
    warehouse.replace("whole", df)
    warehouse.replace_partitions("parts", df, ["feed"])
    with pytest.raises(ValueError, match="only be replaced whole"):
        warehouse.replace_partitions("whole", df, ["feed"])
    with pytest.raises(ValueError, match="merge into it"):
        warehouse.append("parts", df)


def test_merge_applies_each_batch_exactly_once_despite_reordering_and_failure(
    spark, warehouse
):
    table = TiledTable(warehouse, "totals")
    sunday = at("2026-03-01 23:00")
    monday = at("2026-03-02")
    table.merge(
        make_df(spark, TIME_SERIES_SCHEMA, (1, sunday, 1), (1, monday, 1)),
        add_up,
        Batch(1),
    )
    updates_df = make_df(spark, TIME_SERIES_SCHEMA, (1, monday, 10))

    with pytest.raises(PySparkException):
        table.merge(updates_df, lambda rows: inject_failure(add_up(rows)), Batch(5))
    assert collect_sorted_rows(table.read()) == [(1, sunday, 1), (1, monday, 1)]

    for batch_id in (5, 2, 5, 1):
        assert table.merge(updates_df, add_up, Batch(batch_id)) == {MONDAY_TILE}
    assert collect_sorted_rows(table.read()) == [(1, sunday, 1), (1, monday, 21)]
    assert table.applied_batches() == {1, 2, 5}


def test_late_arriving_row_rewrites_only_its_day_and_zone_bucket(spark, warehouse):
    table = TiledTable(warehouse, "totals")
    days = [at("2026-03-02"), at("2026-03-03")]
    table.merge(
        make_df(
            spark,
            TIME_SERIES_SCHEMA,
            *[(zone, day, 1) for zone in (1, 2, 40) for day in days],
        ),
        add_up,
    )
    original_files = set(table.read().inputFiles())
    table.merge(make_df(spark, TIME_SERIES_SCHEMA, (1, days[0], 10)), add_up)
    (replaced_file,) = original_files - set(table.read().inputFiles())
    assert (
        len(original_files) == 4
        and f"tile_day={MONDAY_TILE.day}/zone_bucket=0/" in replaced_file
    )
    assert collect_sorted_rows(table.read([MONDAY_TILE])) == [
        (1, days[0], 11),
        (2, days[0], 1),
    ]

    spark.conf.set(ZONES_PER_BUCKET, 8)
    try:
        with pytest.raises(ValueError, match="32 zones per bucket"):
            table.merge(make_df(spark, TIME_SERIES_SCHEMA, (40, days[0], 1)), add_up)
    finally:
        spark.conf.unset(ZONES_PER_BUCKET)


def test_retry_completes_commit_interrupted_before_partition_swap(
    spark, warehouse, monkeypatch
):
    table = TiledTable(warehouse, "totals")
    df = make_df(spark, TIME_SERIES_SCHEMA, (1, at("2026-03-02"), 1))
    table.merge(df, add_up, Batch(0))
    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "finish_commit", lambda name: None)
        table.merge(df, add_up, Batch(1))
    assert collect_rows(table.read(), "amount") == [(1,)]
    table.merge(df, add_up, Batch(1))
    assert collect_rows(table.read(), "amount") == [(2,)]


def test_append_new_reads_only_affected_tiles(spark, warehouse):
    table = TiledTable(warehouse, "seen")
    days = [at("2026-03-02"), at("2026-03-03")]
    table.append_new(
        make_df(spark, TIME_SERIES_SCHEMA, (40, days[0], 1), (1, days[1], 1))
    )
    # Corrupt both existing files so the append fails if it reads either one.
    for file in table.read().inputFiles():
        local_path(file).write_text("not Parquet")
    assert (
        table.append_new(make_df(spark, TIME_SERIES_SCHEMA, (1, days[0], 1))).rows == 1
    )


def test_append_new_skips_duplicate_and_existing_rows(spark, warehouse):
    table = TiledTable(warehouse, "seen")
    day = at("2026-03-02")
    table.append_new(make_df(spark, TIME_SERIES_SCHEMA))
    assert (
        table.append_new(
            make_df(spark, TIME_SERIES_SCHEMA, (1, day, 1), (1, day, 1))
        ).rows
        == 1
    )
    assert (
        table.append_new(
            make_df(spark, TIME_SERIES_SCHEMA, (1, day, 1), (1, day, 2))
        ).rows
        == 1
    )
    assert collect_sorted_rows(table.read()) == [(1, day, 1), (1, day, 2)]


def test_append_new_is_idempotent_when_interrupted_before_partition_registration(
    spark, warehouse
):
    table = TiledTable(warehouse, "seen")
    df = make_df(spark, TIME_SERIES_SCHEMA, (1, at("2026-03-02"), 1))
    table.append_new(df)
    spark.sql(
        f"ALTER TABLE {warehouse.qualified('seen')} DROP PARTITION (tile_day = {MONDAY_TILE.day}, zone_bucket = 0)"
    )
    table.append_new(df)
    assert collect_rows(table.read()) == collect_rows(df)


@pytest.fixture(params=["jdbc", "catalog"])
def target(request, spark, tmp_path):
    database_name = f"replica_{uuid.uuid4().hex}"
    settings = {
        # Derby runs embedded in the test JVM, so no database server is needed.
        "jdbc": {
            "spark.gridlens.replica.jdbc.url": f"jdbc:derby:memory:{database_name};create=true"
        },
        "catalog": {
            replica.DATABASE_SETTING: database_name,
            replica.LOCATION_SETTING: str(tmp_path),
        },
    }
    return replica.resolve_replica_target(spark, settings[request.param])


def test_replication_overwrites_target_unless_source_is_empty(spark, target):
    rows = [(1, at("2026-03-29 01:00"), 0.1 + 0.2)] * 2
    source_df = make_df(spark, "zone_id bigint, ts timestamp, load_mw double", *rows)
    replica.replicate(source_df.withColumn("zone_id", lit(9)), target)
    assert replica.replicate(source_df, target).rows == 2
    assert replica.replicate(source_df.limit(0), target).action is Action.KEPT
    assert collect_rows(target.read(replica.MASTER_TABLE)) == rows


def test_jdbc_read_is_partitioned_across_connections(spark):
    database = replica.JdbcDatabase(
        spark,
        {"url": f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"},
        connections=4,
    )
    source_df = make_df(
        spark,
        TIME_SERIES_SCHEMA,
        (1, None, 0),
        *[(1, at(f"2026-03-{day:02}"), day) for day in range(1, 21)],
    )
    database.replace("readings", source_df)
    result_df = database.read("readings")
    assert collect_sorted_rows(result_df) == collect_sorted_rows(source_df)
    assert result_df.select(spark_partition_id()).distinct().count() == 4


def test_replication_logs_and_skips_when_no_target_is_configured(spark, caplog):
    assert (
        replica.replicate(
            spark.range(1), replica.resolve_replica_target(spark, {})
        ).action
        is Action.ABSENT
    )
    assert "no replica target" in caplog.text
