"""Test raw CSV and JSON file ingestion. All input files are synthetic."""

from __future__ import annotations

import json
from datetime import date
from pathlib import Path

import pytest

from gridlens import cli
from gridlens.ingest.meters import COMPONENTS
from gridlens.ingest.radiation import RADIATION_FIELDS

RECORD = {"datetime": "2026-01-01", "Meta": {"Grid Zone": "Liège"}}


def write(base_dir: Path, files: dict[str, str | bytes]) -> None:
    for name, content in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )


def test_cli_loads_valid_files_and_exits_nonzero_on_malformed_file(
    spark, warehouse, tmp_path
):
    write(
        tmp_path,
        {"good.json": json.dumps([RECORD]), "bad.json": json.dumps([RECORD])[:-3]},
    )
    file_args = [f"{tmp_path}/{name}.json={name}" for name in ("good", "bad")]
    assert (
        cli.main(
            [
                "load",
                *file_args,
                "--warehouse",
                warehouse.location,
                "--database",
                warehouse.database,
            ],
            spark,
        )
        == 1
    )
    assert warehouse.tables() == ["good"]
