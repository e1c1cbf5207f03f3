"""Replication of the master table to a secondary database."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from gridlens.outcomes import Action, Outcome, log_outcome
from gridlens.sinks.warehouse import Warehouse

MASTER_TABLE = "master_energy_table"

_JDBC_SETTINGS = "spark.gridlens.replica.jdbc."
DATABASE_SETTING = "spark.gridlens.replica.database"
LOCATION_SETTING = "spark.gridlens.replica.location"
# Prefer time columns: rows are evenly distributed over time but may be skewed by zone.
_PARTITION_COLUMN_TYPES = ("timestamp", "date", "bigint", "int")


@dataclass(frozen=True)
class JdbcDatabase:
    """A database accessed over JDBC. `options` holds Spark JDBC data source options, such as `url`.

    `connections` limits the number of concurrent tasks, and `quote` is the identifier quote character.
    """

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)
    connections: int = 16
    quote: str = '"'

    def read(self, table: str, partition_by: str | None = None) -> DataFrame:
        """Read a table in parallel over ranges of `partition_by` (default: the first time or integer column)."""
        reader = self._reader().option("dbtable", table)
        dtypes = reader.load().dtypes
        partition_by = partition_by or next(
            (
                name
                for preferred_type in _PARTITION_COLUMN_TYPES
                for name, dtype in dtypes
                if dtype == preferred_type
            ),
            None,
        )
        if partition_by is None:
            return reader.load()
        quoted_column = f"{self.quote}{partition_by}{self.quote}"
        bounds_df = self.query(
            f"SELECT MIN({quoted_column}) AS low_end, MAX({quoted_column}) AS high_end FROM {table}"
        )
        low, high = bounds_df.select(
            *(bounds_df[name].cast("string") for name in bounds_df.columns)
        ).first()
        partition_options = {
            "partitionColumn": partition_by,
            "lowerBound": low,
            "upperBound": high,
            "numPartitions": self.connections,
        }
        return (reader if low is None else reader.options(**partition_options)).load()

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and return its result."""
        return self._reader().option("query", sql).load()

    def replace(self, table: str, df: DataFrame, max_attempts: int = 2) -> Outcome:
        """Drop and reload a table.

        Each task commits independently, so a task retried after executor loss can insert duplicate rows.
        The target row count is therefore verified, and the write is retried on a mismatch.
        """
        expected_count = df.count()
        writer = df.write.format("jdbc").options(
            numPartitions=self.connections, batchsize=10_000
        )
        for _ in range(max_attempts):
            writer.options(**self.options).option("dbtable", table).save(
                mode="overwrite"
            )
            if (
                self.query(f"SELECT COUNT(*) AS stored_rows FROM {table}").first()[0]
                == expected_count
            ):
                return log_outcome(table, Action.REBUILT, expected_count)
        raise RuntimeError(
            f"{table} does not hold the {expected_count} rows that were sent to the target"
        )

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(**self.options)


def resolve_replica_target(
    spark: SparkSession, settings: Mapping[str, str]
) -> JdbcDatabase | Warehouse | None:
    """Return the replica database configured in `settings` (e.g. `spark.conf.getAll`), or None if there is none.

    Configure a JDBC target with `spark.gridlens.replica.jdbc.<option>`. For another catalog database,
    set `spark.gridlens.replica.database` and `spark.gridlens.replica.location`.
    """
    jdbc_options = {
        key.removeprefix(_JDBC_SETTINGS): value
        for key, value in settings.items()
        if key.startswith(_JDBC_SETTINGS)
    }
    if jdbc_options.get("url"):
        return JdbcDatabase(spark, jdbc_options)
    if settings.get(DATABASE_SETTING):
        return Warehouse(spark, settings[DATABASE_SETTING], settings[LOCATION_SETTING])
    return None


def replicate(
    df: DataFrame, target: JdbcDatabase | Warehouse | None, table: str = MASTER_TABLE
) -> Outcome:
    """Overwrite the target table. Skip the write if the source is empty, as that suggests an upstream failure."""
    if target is None:
        return log_outcome(
            table, Action.ABSENT, detail="no replica target is configured"
        )
    if not df.take(1):
        return log_outcome(
            table,
            Action.KEPT,
            detail="the source is empty, so replication is cancelled",
        )
    return target.replace(table, df)
