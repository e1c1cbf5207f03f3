"""Generate a small landing directory of edge-case data.

All data is synthetic, and much of it is deliberately malformed.
"""

from __future__ import annotations

import json
import math
import random
from collections.abc import Iterator
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq

from gridlens.ingest.meters import COMPONENTS
from tests.builders import make_arrow_table, at

INVALID_TIMESTAMPS = (
    None,
    "",
    "n/a",
    "2026",
    "2026-03",
    "10:15",
    "2026-02-30T10:00:00",
    "2026-03-20T24:00:00",
    "2026-3-20 10:00:00",
    "2026-03-20T10:00:60Z",
    "2026-03-20T10:00:00.5",
    "2026-03-20T10:00:00 UTC",
    "2026-03-20T10:00:00+0100",
    "2026-03-20T10",
    "2026-03-20Z",
    "2026-03-20t10:00",
    "2026-03-20  10:00",
    "2026-03-20T10:00:1Z",
)
EDGE_CASE_CELLS = (
    "",
    "NA",
    "NaN",
    "inf",
    "Infinity",
    "1d",
    "0x1p3",
    "1e999",
    "1 2",
    "--1",
    ".",
    "٣",
    " 7.25\u00a0",
    "+.5",
    "5.",
    "-3.5",
    "1.5E2",
    "0",
    "-0.0",
    "0012",
)
EDGE_CASE_CODES = (
    "01",
    " 2 ",
    "3.0",
    "4e0",
    "5",
    "6",
    "99",
    "99",
    "7.5",
    "Totaal",
    "",
    "-8",
    "99999999999999999999",
)

_PADDING = "\u2003\u2003\u2003\n\r"
_START = at("2026-03-09")
_HOURS = 25 * 24


def write_edge_case_landing(folder: Path, seed: int = 1) -> str:
    for table, rows in _DeliveryGenerator(seed).tables().items():
        pq.write_table(make_arrow_table(table, rows), folder / f"{table}.parquet")
    return str(folder)


class _DeliveryGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.ids = count(1)

    def tables(self) -> dict[str, list[tuple]]:
        return {
            "grid_load": self.with_repeats(self.load()),
            "production_raw": self.with_repeats(self.production()),
            "wind_raw": self.with_repeats(self.wind()),
            "radiation_responses": list(self.radiation()),
            "radiation_legacy": [
                (9, 0, self.spell(hour), self.value(5)) for hour in self.hours(0.02)
            ],
            "weather_forecasts": [
                (
                    1,
                    hour,
                    hour + timedelta(hours=lead_hours),
                    self.value(300),
                    self.value(8),
                )
                for hour in self.hours(0.05)
                for lead_hours in (0, 1, 1, 24, 25)
            ],
            "grid_responses": list(self.responses()),
            "municipal_files": list(self.municipal_files()),
            "register_files": self.register_files(),
            "meter_files": list(self.meter_files()),
            "unit_conversions": [
                (source, target, self.value(1000))
                for source in ("kW", "MW", "m/s", "km/h", " kw", "", None)
                for target in ("mw", "KW", "Km/H", "m/s", None)
            ],
        }

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def hours(self, fraction: float) -> list[datetime]:
        return [
            _START + timedelta(hours=hour)
            for hour in range(_HOURS)
            if self.chance(fraction)
        ]

    def with_repeats(self, rows: Iterator[tuple]) -> list[tuple]:
        base_rows = list(rows)
        all_rows = (
            base_rows
            + self.random.sample(base_rows, len(base_rows) // 10)
            + [base_rows[5]] * (len(base_rows) // 2)
        )
        return self.random.sample(all_rows, len(all_rows))

    def spell(self, timestamp: datetime, invalid_rate: float = 0.02) -> str | None:
        if self.chance(invalid_rate):
            return self.random.choice(INVALID_TIMESTAMPS)
        suffix, offset_minutes = self.random.choice(
            [
                ("", 0),
                ("Z", 0),
                ("+00", 0),
                ("+02:00", 120),
                ("-05", -300),
                ("+05:30", 330),
                ("-00:30", -30),
            ]
        )
        local_ts = timestamp + timedelta(minutes=offset_minutes)
        time_text = (
            f"{local_ts:%H:%M}"
            if local_ts.second == 0 and self.chance(0.3)
            else f"{local_ts:%H:%M:%S}"
        )
        text = f"{local_ts:%Y-%m-%d}{self.random.choice('T ')}{time_text}{suffix}".removesuffix(
            "T00:00"
        )
        return (
            f"\u00a0 {text}{self.random.choice(_PADDING)}" if self.chance(0.1) else text
        )

    def value(self, mean: float, missing: float = 0.04) -> float | None:
        if self.chance(missing):
            return self.random.choice([None, math.nan, math.inf, -math.inf])
        return mean * self.random.uniform(0.7, 1.3)

    def arrival(self, event_time: datetime) -> datetime:
        return event_time + timedelta(
            minutes=self.random.choice([-5, 15, 15, 15, 45, 90, 120, 121, 900, 15_000])
        )

    def load(self) -> Iterator[tuple]:
        def make_row(zone_id: int, event_time: datetime, load: float | None) -> tuple:
            forecasts = self.value(9000), self.value(9000, missing=0.5)
            return (
                zone_id,
                self.spell(event_time),
                "PT15M",
                load,
                *forecasts,
                self.arrival(event_time),
            )

        for hour in self.hours(0.99):
            for seconds in (0, 0, 1800, 3599):
                yield make_row(
                    1,
                    hour + timedelta(seconds=seconds),
                    self.value(90_000 if self.chance(0.01) else 9000),
                )
        for hour in self.hours(0.45):
            yield make_row(
                2,
                hour,
                self.random.choice([0.0, 0.0, 0.0, 0.0, -0.0, -40.25, 7000.125]),
            )
        for hour in self.hours(0.5):
            for minutes in range(self.random.randint(1, 3)):
                yield make_row(3, hour + timedelta(minutes=minutes), 7000.1)
        yield 1, "2000-01-01 00:00", None, 5.0, None, None, _START
        for extreme_ts in (
            "1969-12-31T23:59:59",
            "0001-01-01T00:00:00+01:00",
            "1582-10-10",
            "9999-12-31 23:59:59",
        ):
            yield 4, extreme_ts, None, 5.0, None, None, _START + timedelta(hours=_HOURS)
        yield 5, None, None, None, None, None, _START

    def production(self) -> Iterator[tuple]:
        for zone_id, fraction, missing in (
            (1, 1.0, 0.01),
            (2, 0.8, 0.3),
            (3, 0.8, 0.0),
            (6, 0.05, 0.1),
        ):
            for hour in self.hours(fraction):
                for minutes in (0, 30)[: 1 + self.chance(0.3)]:
                    event_time = hour + timedelta(minutes=minutes)
                    values = [self.value(650_000, missing) for _ in range(4)]
                    yield zone_id, self.spell(event_time), *values, self.arrival(
                        event_time
                    )

    def wind(self) -> Iterator[tuple]:
        for zone_id, fraction in ((1, 0.99), (2, 0.3), (7, 0.01)):
            for hour in self.hours(fraction):
                yield zone_id, self.spell(hour), self.value(12), self.value(
                    5, 0.5
                ), 3.3, self.value(5, 0.995)

    def radiation(self) -> Iterator[tuple]:
        def make_response(zone_id: int, fetch_day: int, series: dict | None) -> tuple:
            return (
                next(self.ids),
                _START + timedelta(days=fetch_day),
                zone_id,
                50.0,
                4.0,
                series,
            )

        def make_series(hours: list[datetime]) -> dict:
            names = ("shortwave_radiation", "direct_radiation", "diffuse_radiation")
            values = {
                name: [self.value(hour.hour * 50 - 100) for hour in hours]
                for name in names
            }
            return {"time": [self.spell(hour) for hour in hours], **values}

        for zone_id, fetch_day, fraction in (
            (1, 2, 0.3),
            (1, 1, 1.0),
            (1, 2, 0.3),
            (2, 1, 0.5),
            (8, 1, 0.0),
        ):
            yield make_response(
                zone_id,
                fetch_day,
                make_series(self.hours(fraction) + self.hours(fraction / 10)),
            )
        yield make_response(1, 9, None)
        yield make_response(
            1, 9, make_series(self.hours(0.1)) | {"direct_radiation": None}
        )
        yield make_response(
            1, 9, make_series(self.hours(0.1)) | {"diffuse_radiation": [1.0]}
        )

    def responses(self) -> Iterator[tuple]:
        record_factories = {
            1: lambda: {
                "load": 1,
                "TotalLoad": self.field(),
                "Meta": {"Area Name": 'Liège, "€"', "Empty": {}},
            },
            2: lambda: {
                "totalload": 4.5,
                "eliagridload": None,
                "resolutioncode": 15,
                "flags": [1, {"a": None}],
            },
            3: lambda: {
                "Forecast": {"Day.Ahead": 7},
                "ok": True,
                "z": {"y": {"X x": self.field()}},
                "measured": 2.5,
            },
            4: lambda: {
                "Total Load": self.field(),
                "measured": self.field(),
                "zone_id": "x",
                "results": 3,
                "ts": 1,
            },
            5: lambda: {
                "dayaheadforecast": 3,
                "note": "no load here",
                "meta": {"area_name": 5},
            },
        }
        bad_payloads = (
            None,
            "",
            "null",
            "12",
            '"text"',
            "[]",
            "{}",
            '[{"datetime": "2026-03-20"',
            '{"results": []} x',
        )
        for zone_id, make_record in record_factories.items():
            for feed in ("total_load", "wind_power", "solar_pv", "Total_Load"):
                for _ in range(4):
                    time_key = self.random.choice(["datetime", "DateTime"])
                    records = [
                        {time_key: self.spell(hour, 0.1), **make_record()}
                        for hour in self.hours(0.01)
                    ]
                    elements = [
                        3,
                        *records,
                        None,
                        [{"datetime": "2026-03-20"}],
                        '{"a": 1}',
                        {},
                    ]
                    document = self.random.choice(
                        [
                            elements,
                            {"total_count": 1, "results": elements},
                            *records[:1],
                        ]
                    )
                    payload = json.dumps(
                        document,
                        indent=self.random.choice([None, 2]),
                        ensure_ascii=self.chance(0.5),
                    )
                    status = self.random.choice([200] * 8 + [503, None])
                    yield next(self.ids), self.arrival(
                        _START
                    ), zone_id, feed, status, payload
                yield next(self.ids), _START, zone_id, feed, 200, self.random.choice(
                    bad_payloads
                )

    def field(self) -> object:
        return self.random.choice(
            [
                None,
                "12.5",
                True,
                9007199254740993,
                *(self.random.random() for _ in range(9)),
            ]
        )

    def csv(
        self,
        header: list[str],
        time_index: int,
        timestamps: list[datetime],
        delimiter: str = ",",
    ) -> str:
        lines = [delimiter.join(header)]
        for timestamp in timestamps:
            cells = [self.cell() for _ in header]
            cells[time_index] = self.spell(timestamp, 0.05) or ""
            n_cells = self.random.choice(
                [len(cells)] * 8 + [len(cells) - 2, len(cells) + 1]
            )
            lines += [delimiter.join([*cells, "8"][:n_cells])] * self.random.choice(
                [1, 1, 1, 1, 2]
            )
            lines += [""] * self.chance(0.1)
        eol = self.random.choice(["\n", "\r\n"])
        return (
            "\ufeff" * self.chance(0.3)
            + eol * self.chance(0.1)
            + eol.join(lines)
            + eol * self.chance(0.5)
        )

    def cell(self) -> str:
        if self.chance(0.15):
            return self.random.choice(EDGE_CASE_CELLS)
        return "40" if self.chance(0.4) else f"{self.random.uniform(0, 900):.4f}"

    def municipal_files(self) -> Iterator[tuple]:
        invalid_names = (
            "realtime_solar_20260230.csv",
            "REALTIME_WIND_20260330.CSV",
            "realtime_wind_20260330.csv\n",
        )
        days = [
            at("2026-02-27") + timedelta(days=offset)
            for offset in (0, 1, 2, 30, 31, 32, 33)
        ]
        prefixes = (
            "realtime_solar",
            "realtime_wind",
            "installed_capacity_solar",
            "installed_capacity_wind",
        )
        empty_contents = [None, "", "tijd,1\n", "t\n2026-03-30"]
        for zone_id in (1, 2):
            for day in days:
                for name in [f"{prefix}_{day:%Y%m%d}.csv" for prefix in prefixes] + [
                    self.random.choice(invalid_names)
                ]:
                    for _ in range(self.random.choice([0, 1, 1, 1, 2, 3])):
                        header = [
                            self.random.choice(["tijd", "", "5"]),
                            *self.random.sample(EDGE_CASE_CODES, 10),
                        ]
                        timestamps = [
                            day + timedelta(minutes=450 * self.random.randint(-1, 4))
                            for _ in range(5)
                        ]
                        text = self.random.choice(
                            [self.csv(header, 0, timestamps)] * 9 + empty_contents
                        )
                        yield next(self.ids), day + timedelta(
                            days=self.random.choice([1, 1, 30])
                        ), zone_id, name, text

    @staticmethod
    def register_files() -> list[tuple]:
        header = "Code NIS|Administratieve eenheden\n"
        return [
            (
                "a.csv",
                f"\ufeff{header}001|\u00a0Liège €\t\n1|Second\nx|None\n|Blank\n2.0| ANTWERPEN\n\n3|\n".encode(),
            ),
            (
                "Z.csv",
                " Administratieve eenheden |Code NIS|Code NIS\r\n’t Œuf|4|5\r\nShort\r\n".encode(
                    "cp1252"
                ),
            ),
            (
                "c.csv",
                f'{header}3|Late\n4|Later file\n5|Caf\xe9\x81\x85x\n7.5|Half\n-8|A, "B"\n'.encode(
                    "latin-1"
                ),
            ),
            ("d.csv", b"Other|Columns\n6|Unnamed\n"),
            ("e.csv", b""),
            ("f.csv", None),
        ]

    def meter_files(self) -> Iterator[tuple]:
        valid_columns = {
            "2021_district": [*COMPONENTS, " Vacuum", "Total"],
            "2022_district": [*COMPONENTS, "time"],
            "2021_apartments": ["1", "01", "2 ", "2", "999999999"],
            "2022_apartments": ["1.1", "1.1", "1.2", " 2.1", "2.1.1", "Total", "3"],
        }
        invalid_columns_by_site = {
            3: {"2022_district": list(COMPONENTS)[2:]},
            4: {"2021_apartments": ["1", "Total", ""]},
            5: {"2022_apartments": ["1.1", "aux.1", "1234567890.1"]},
            6: {"2021_district": None},
        }
        for site_id in range(1, 8):
            for name, columns in (
                valid_columns | invalid_columns_by_site.get(site_id, {})
            ).items():
                for _ in range(self.random.randint(1, 2)):
                    header = self.random.sample(
                        ["Time\u00a0", *(columns or [])], len(columns or []) + 1
                    )
                    timestamps = [
                        at(f"{name[:4]}-06-05 22:00") + timedelta(minutes=15 * step)
                        for step in range(16)
                    ]
                    text = self.csv(
                        header,
                        header.index("Time\u00a0"),
                        timestamps,
                        self.random.choice(";,\t|"),
                    )
                    yield next(self.ids), _START, site_id, f"{name}_15min.csv", (
                        text if columns else None
                    )
            yield next(self.ids), at(
                "2027-01-01"
            ), site_id, "2021_district_15min.csv", None
        yield next(self.ids), at(
            "2027-01-01"
        ), 7, "2022_apartments_15min.csv", "\ufeff\n"
        yield next(self.ids), _START, 8, "2021_district_15min.csv", "a|b,c\n"
        yield next(self.ids), _START, 9, "notes.txt", "Not a meter file"
