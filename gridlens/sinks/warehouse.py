"""A catalog database of Parquet tables that never exposes partial writes.

Overwriting Parquet in place deletes the old data before the new data is committed. Each table, or each
partition of a partitioned table, therefore has two directories, `slot=a` and `slot=b`. A write goes to the
inactive slot, and the catalog switches to it afterwards. As a result, a job can read the table it replaces,
an interrupted job changes nothing, and at most two copies are stored. Each table supports one writer at a time.
"""

from __future__ import annotations

import dataclasses
import json
import os
import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, count, expr, lit, struct, when

from gridlens.operators.columns import quoted
from gridlens.outcomes import Action, Outcome, log_outcome
from gridlens.session import run_concurrently, scratch_folder, use_utc

Partition = tuple[str, ...]

_SLOT_PROPERTY = "gridlens.slot"
_PARTITION_SLOT_PREFIX = "gridlens.slot."
_UNFINISHED_PROPERTY = "gridlens.unfinished"
_DRAFT, _RETIRED = "__draft", "__retired"


class Warehouse:
    """Manages the tables and views of one catalog database, stored under one location."""

    def __init__(self, spark: SparkSession, database: str, location: str) -> None:
        self.spark = use_utc(spark)
        self.database = database
        self.location = _absolute_location(location)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {_sql_literal(self.location)}"
        )
        for name in self._listed("TABLES"):
            if name.endswith(_RETIRED):
                self._settle(name.removesuffix(_RETIRED))

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory, for a run that needs its tables only temporarily."""
        return cls(
            spark, f"gridlens_{uuid.uuid4().hex}", scratch_folder(spark, "warehouse")
        )

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified name of a table or view."""
        return f"{quoted(self.database)}.{quoted(_validate_identifier(name))}"

    def folder(self, kind: str, name: str) -> str:
        """Return the directory for a table, export, archive or checkpoint. The warehouse writes only to these paths."""
        return (
            f"{self.location}/{_validate_identifier(kind)}/{_validate_identifier(name)}"
        )

    def tables(self) -> list[str]:
        """List the base table names, excluding views."""
        names = self._listed("TABLES") - self._listed("VIEWS")
        return sorted(name for name in names if not name.endswith((_DRAFT, _RETIRED)))

    def exists(self, *names: str) -> bool:
        return all(
            self.spark.catalog.tableExists(self.qualified(name)) for name in names
        )

    def has_columns(self, name: str, columns: Iterable[str]) -> bool:
        return self.exists(name) and set(columns) <= set(self.read(name).columns)

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def properties(self, name: str) -> dict[str, str]:
        """Return the `gridlens.*` table properties, or an empty dict if the table does not exist."""
        if not self.exists(name):
            return {}
        property_rows = self.spark.sql(
            f"SHOW TBLPROPERTIES {self.qualified(name)}"
        ).collect()
        return {
            key: value for key, value in property_rows if key.startswith("gridlens.")
        }

    def partitions(self, name: str) -> set[Partition]:
        """Return the values of the non-empty partitions as strings."""
        return set(_partition_slots(self.properties(name)))

    def attach(self, name: str, path: str) -> None:
        """Register existing Parquet files as an external table without copying them."""
        self._publish(
            name, f"USING parquet LOCATION {_sql_literal(_absolute_location(path))}"
        )

    def create_view(self, name: str, query: str) -> None:
        """Create or replace a view. It references tables by name, so it stays valid when they are replaced."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def stage(self, name: str, rows: DataFrame) -> DataFrame:
        """Materialize an intermediate result outside the catalog, overwriting the previous run's output."""
        folder = self.folder("staging", name)
        rows.write.parquet(folder, mode="overwrite")
        return self.spark.read.schema(rows.schema).parquet(folder)

    def replace(
        self, name: str, rows: DataFrame, veto: Callable[[], str] | None = None
    ) -> Outcome:
        """Overwrite a table's data and schema with `rows`.

        `veto` is called after the write, before the commit. If it returns a reason, the table is left unchanged.
        """
        existed = self.exists(name)
        slot = _other_slot(self.properties(name).get(_SLOT_PROPERTY))
        location = f"{self._table_folder(name)}/slot={slot}"
        observation = Observation()
        rows.observe(observation, count("*").alias("rows")).write.parquet(
            location, mode="overwrite"
        )
        if veto and (reason := veto()):
            return log_outcome(name, Action.KEPT, detail=reason)
        self._publish(name, _table_ddl(rows, (), location, {_SLOT_PROPERTY: slot}))
        return log_outcome(
            name, Action.REBUILT if existed else Action.LOADED, observation.get["rows"]
        )

    def append(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        properties: Mapping[str, str] | None = None,
    ) -> Outcome:
        """Append rows using Spark's native append, creating the table with `properties` if needed."""
        if self.partitions(name):
            raise ValueError(
                f"{name} is kept by replacing partitions; merge into it instead"
            )
        observation = Observation()
        rows = rows.observe(observation, count("*").alias("rows"))
        if self.exists(name):
            rows.select(*map(quoted, self.read(name).columns)).write.insertInto(
                self.qualified(name)
            )
            self.spark.catalog.refreshTable(self.qualified(name))
            return log_outcome(name, Action.MERGED, observation.get["rows"])
        location = f"{self._table_folder(name)}/slot=a"
        rows.write.parquet(location, mode="overwrite", partitionBy=list(partition_by))
        ddl = _table_ddl(
            rows, partition_by, location, {_SLOT_PROPERTY: "a", **(properties or {})}
        )
        self._publish(name, ddl, "RECOVER PARTITIONS" if partition_by else "")
        return log_outcome(name, Action.LOADED, observation.get["rows"])

    def declare_partitions(
        self, name: str, columns: Sequence[str], partitions: Iterable[Partition]
    ) -> None:
        """Register any of `partitions` missing from the catalog, for a table written with `append`."""
        if specs := " ".join(_partition_spec(columns, values) for values in partitions):
            self.spark.sql(
                f"ALTER TABLE {self.qualified(name)} ADD IF NOT EXISTS {specs}"
            )

    def replace_partitions(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str],
        *,
        whole_branches: bool = False,
        also_clear: Iterable[Partition] = (),
        properties: Mapping[str, str] | None = None,
    ) -> Outcome:
        """Overwrite the partitions present in `rows`, leaving the files and metadata of other partitions untouched.

        Partitions in `also_clear` are dropped if they receive no new rows. With `whole_branches`, so are all
        that share a top-level partition value with a written one. A single table property update commits
        the new directories together with `properties`; partition locations are then updated individually.
        """
        self.finish_commit(name)
        existed = self.exists(name)
        stored_properties = self.properties(name)
        if existed and stored_properties.get(_SLOT_PROPERTY) != "per partition":
            raise ValueError(
                f"{name} was not written by partition, so it can only be replaced whole"
            )
        slots = _partition_slots(stored_properties)
        row_count, written = self._write_idle_slots(name, rows, partition_by, slots)

        top_level_values = (
            {partition[0] for partition in written} if whole_branches else set()
        )
        to_drop = (
            set(also_clear) | {key for key in slots if key[0] in top_level_values}
        ) & slots.keys() - written
        new_slots = {key: _other_slot(slots.get(key)) for key in written}
        updates = {
            _PARTITION_SLOT_PREFIX + "/".join(key): new_slots.get(key, "")
            for key in written | to_drop
        }
        updates |= {_SLOT_PROPERTY: "per partition", **(properties or {})}
        folder = self._table_folder(name)
        if existed:
            steps = {
                "by": list(partition_by),
                "add": [*written - slots.keys()],
                "move": [*written & slots.keys()],
            }
            updates[_UNFINISHED_PROPERTY] = json.dumps(steps | {"drop": [*to_drop]})
            self.spark.sql(
                f"ALTER TABLE {self.qualified(name)} SET TBLPROPERTIES ({_format_properties(updates)})"
            )
            self.finish_commit(name)
        else:
            clauses = " ".join(
                _partition_clause(folder, partition_by, key, slot)
                for key, slot in new_slots.items()
            )
            self._publish(
                name,
                _table_ddl(rows, partition_by, folder, updates),
                f"ADD {clauses}" if new_slots else "",
            )
        outcome = log_outcome(
            name, Action.REBUILT if existed else Action.LOADED, row_count
        )
        return dataclasses.replace(outcome, partitions=frozenset(written))

    def finish_commit(self, name: str) -> None:
        """Apply the last commit's pending partition changes to the catalog. Safe to retry after a failure."""
        stored_properties = self.properties(name)
        if _UNFINISHED_PROPERTY not in stored_properties:
            return
        steps = json.loads(stored_properties[_UNFINISHED_PROPERTY])
        slots = _partition_slots(stored_properties)
        alter = f"ALTER TABLE {self.qualified(name)}"
        folder = self._table_folder(name)

        def build_clause(key: list[str], keyword: str = "") -> str:
            return _partition_clause(
                folder, steps["by"], key, slots[tuple(key)], keyword
            )

        if steps["add"]:
            self.spark.sql(
                f"{alter} ADD IF NOT EXISTS {' '.join(map(build_clause, steps['add']))}"
            )
        # Run concurrently: SET LOCATION takes one partition per statement, and late data can affect many.
        run_concurrently(
            self.spark,
            [
                partial(self.spark.sql, f"{alter} {build_clause(key, 'SET')}")
                for key in steps["move"]
            ],
        )
        if specs := ", ".join(
            _partition_spec(steps["by"], key) for key in steps["drop"]
        ):
            self.spark.sql(f"{alter} DROP IF EXISTS {specs}")
        self.spark.sql(
            f"{alter} UNSET TBLPROPERTIES ({_sql_literal(_UNFINISHED_PROPERTY)})"
        )

    def _write_idle_slots(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str],
        slots: Mapping[Partition, str],
    ) -> tuple[int, set[Partition]]:
        in_slot_a = in_partitions(
            partition_by, [key for key, slot in slots.items() if slot == "a"]
        )
        observation = Observation()
        (
            rows.withColumn("slot", when(in_slot_a, "b").otherwise("a"))
            .observe(
                observation,
                count("*").alias("rows"),
                collect_partitions(partition_by).alias("keys"),
            )
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(
                self._table_folder(name),
                mode="overwrite",
                partitionBy=[*partition_by, "slot"],
            )
        )
        metrics = observation.get
        return metrics["rows"], {as_partition(key) for key in metrics["keys"]}

    def _publish(self, name: str, ddl: str, alter_clause: str = "") -> None:
        """Create the new catalog entry under a temporary name, then swap it in. No data is moved."""
        table, temp_table, backup_table = (
            self.qualified(name + suffix) for suffix in ("", _DRAFT, _RETIRED)
        )
        existed = self.exists(name)
        if not existed and not alter_clause:
            self.spark.sql(f"CREATE TABLE {table} {ddl}")
            return
        self.spark.sql(f"DROP TABLE IF EXISTS {temp_table}")
        self.spark.sql(f"CREATE TABLE {temp_table} {ddl}")
        if alter_clause:
            self.spark.sql(f"ALTER TABLE {temp_table} {alter_clause}")
        try:
            if existed:
                self.spark.sql(f"ALTER TABLE {table} RENAME TO {backup_table}")
            self.spark.sql(f"ALTER TABLE {temp_table} RENAME TO {table}")
        finally:
            self._settle(name)

    def _settle(self, name: str) -> None:
        """Finalize a table swap: drop the backup table, or restore it if the swap did not complete."""
        if not self.exists(name + _RETIRED):
            return
        table = self.qualified(name)
        backup_table = self.qualified(name + _RETIRED)
        self.spark.sql(
            f"DROP TABLE {backup_table}"
            if self.exists(name)
            else f"ALTER TABLE {backup_table} RENAME TO {table}"
        )

    def _table_folder(self, name: str) -> str:
        return self.folder("tables", name)

    def _listed(self, object_type: str) -> set[str]:
        entries = self.spark.sql(
            f"SHOW {object_type} IN {quoted(self.database)}"
        ).collect()
        return {name for _, name, is_temporary in entries if not is_temporary}


def collect_partitions(columns: Sequence[str]) -> Column:
    """Return an aggregate expression that collects the distinct partition values as strings."""
    string_fields = ", ".join(f"{quoted(column)}: string" for column in columns)
    return collect_set(struct(*columns)).cast(f"array<struct<{string_fields}>>")


def as_partition(values: Sequence[str | None]) -> Partition:
    """Validate one entry from `collect_partitions`. Values become directory names, so they must be path-safe."""
    if not all(re.fullmatch(r"[\w.-]+", value or "", re.ASCII) for value in values):
        raise ValueError(f"{values} cannot name a partition")
    return tuple(values)


def in_partitions(columns: Sequence[str], partitions: Iterable[Partition]) -> Column:
    """Return a predicate matching rows in `partitions`. Used as a table filter, it enables partition pruning."""
    paths = ", ".join(sorted(_sql_literal("/".join(values)) for values in partitions))
    return (
        expr(f"concat_ws('/', {', '.join(map(quoted, columns))}) IN ({paths})")
        if paths
        else lit(False)
    )


def _partition_slots(properties: Mapping[str, str]) -> dict[Partition, str]:
    return {
        tuple(key.removeprefix(_PARTITION_SLOT_PREFIX).split("/")): slot
        for key, slot in properties.items()
        if key.startswith(_PARTITION_SLOT_PREFIX) and slot
    }


def _partition_spec(columns: Sequence[str], values: Sequence[str]) -> str:
    pairs = ", ".join(
        f"{quoted(column)} = {_sql_literal(value)}"
        for column, value in zip(columns, values)
    )
    return f"PARTITION ({pairs})"


def _partition_clause(
    folder: str,
    columns: Sequence[str],
    values: Sequence[str],
    slot: str,
    keyword: str = "",
) -> str:
    path = "/".join(
        [
            folder,
            *(f"{column}={value}" for column, value in zip(columns, values)),
            f"slot={slot}",
        ]
    )
    return f"{_partition_spec(columns, values)} {keyword} LOCATION {_sql_literal(path)}"


def _table_ddl(
    rows: DataFrame,
    partition_by: Sequence[str],
    location: str,
    properties: Mapping[str, str],
) -> str:
    partitioning = (
        f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
        if partition_by
        else ""
    )
    return (
        f"({rows.schema.toNullable().toDDL()}) USING parquet {partitioning} "
        f"LOCATION {_sql_literal(location)} TBLPROPERTIES ({_format_properties(properties)})"
    )


def _format_properties(properties: Mapping[str, str]) -> str:
    return ", ".join(
        f"{_sql_literal(key)} = {_sql_literal(value)}"
        for key, value in properties.items()
    )


def _absolute_location(location: str) -> str:
    """Make a location absolute, since the catalog and the file writer resolve relative paths differently."""
    return location.rstrip("/") if ":/" in location else os.path.abspath(location)


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[a-z0-9][a-z0-9_]*", name):
        raise ValueError(
            f"{name!r} is not a valid name: use lower-case letters, digits and underscores"
        )
    return name


def _other_slot(slot: str | None) -> str:
    return "b" if slot == "a" else "a"


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
