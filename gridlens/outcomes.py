"""Per-table job outcomes, logged and returned to the caller."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from enum import StrEnum

log = logging.getLogger("gridlens")


class Action(StrEnum):
    LOADED = "loaded"  # initial load of a new table
    REBUILT = "rebuilt"  # the existing table was overwritten
    MERGED = "merged"  # new rows were appended or merged into the existing table
    EXPORTED = "exported"
    SKIPPED = "skipped"  # there was no need to run
    KEPT = "kept"  # no usable input, so the existing table was left unchanged
    ABSENT = "absent"  # the source or target does not exist
    FAILED = "failed"


@dataclass(frozen=True)
class Outcome:
    table: str
    action: Action
    rows: int | None = None
    detail: str = ""
    partitions: frozenset[tuple[str, ...]] = frozenset()

    def __str__(self) -> str:
        rows_suffix = "" if self.rows is None else f", {self.rows} rows"
        detail_suffix = f" ({self.detail})" if self.detail else ""
        return f"{self.table}: {self.action}{rows_suffix}{detail_suffix}"


def log_outcome(
    table: str, action: Action, row_count: int | None = None, detail: str = ""
) -> Outcome:
    """Log and return an outcome, at WARNING level if it leaves the table stale."""
    outcome = Outcome(table, action, row_count, detail)
    is_stale = action in (Action.KEPT, Action.ABSENT, Action.FAILED)
    log.log(logging.WARNING if is_stale else logging.INFO, "%s", outcome)
    return outcome


def with_detail(outcome: Outcome, detail: str) -> Outcome:
    """Log a detail that is only available after the write and attach it to the outcome."""
    log.info("%s: %s", outcome.table, detail)
    return replace(outcome, detail=detail)


def isolate_failures(
    table: str, job: Callable[..., Outcome], *args: object
) -> Callable[[], Outcome]:
    """Wrap one table's job so that its failure is reported instead of stopping the other tables."""

    def run() -> Outcome:
        try:
            return job(*args)
        except Exception as error:
            log.exception("%s failed", table)
            return Outcome(table, Action.FAILED, detail=describe_error(error))

    return run


def describe_error(error: Exception) -> str:
    first_line = str(error).partition("\n")[0]
    return f"{type(error).__name__}: {first_line}"


def require_success(outcomes: list[Outcome]) -> list[Outcome]:
    """Raise if any table failed, for callers that cannot accept partial results."""
    failures = [str(outcome) for outcome in outcomes if outcome.action is Action.FAILED]
    if failures:
        raise RuntimeError("; ".join(failures))
    return outcomes
