"""Synthetic input data for tests, including deliberately corrupted rows."""

from __future__ import annotations

import csv
import io
import json
import random
import uuid
from collections.abc import Iterable, Mapping
from datetime import date, datetime, time, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stopclock.sources.schemas import FEED_NAMES, HEADER_NAMES, INPUT_SCHEMAS
from stopclock.sources.tables import InputTable

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
}

# All names, places and invalid values below are synthetic test data.
TRACKED_SERVICE_GROUPS = {
    "Urban 2n": "2_5",
    "Urban 5p": "2_5",
    "Urban 104a": "104",
    "Rapid R1": "Rapid",
    "Rapid R2": "Rapid",
}
UNTRACKED_SERVICE_NAMES = [
    "urban 2n",
    "Urban 2n ",
    "Urban  2n",
    "Shuttle",
    "Rural 7",
    "Airport Link A2",
    "Night 00",
    "Bus 𝄞é",
    "",
]
DESTINATIONS = [
    'Old "Kiln", Wharf',
    " Côte Velune ",
    "Co\N{COMBINING CIRCUMFLEX ACCENT}te Velune",
    "back\\slash\\",
    "#hash",
    '"',
    "two\nlines",
    "two\r\nlines\r",
    "null",
    "",
    "x" * 5000,
]
BAD_DATES = [
    "31/02/2025",
    "2025-03-07",
    "7/3/2025",
    "07/03/25",
    "07/03/2025 ",
    "07/03/2025\n",
    "00/00/0000",
    "",
]
BAD_TIMES = ["--:--", "Due", "24:05", "12:60", "7:05", "07:05:00", " 7:05", "+7:05", ""]
CANCELLED_FLAG_VALUES = ["False"] * 6 + ["True", "True", None, "true", ""]


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with an input table's schema. Missing columns are null and extra keys are ignored."""
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[sql_type])
            for column, sql_type in INPUT_SCHEMAS[table_name].items()
        ]
    )
    return pa.Table.from_pylist(list(rows), schema)


def frame(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def deliver(data_dir: Path | str, **tables: Iterable[Mapping]) -> str:
    """Append one Parquet file to each named table under ``data_dir``."""
    for table_name, rows in tables.items():
        table_dir = Path(data_dir, f"{table_name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write, then rename atomically, so a running streaming query never reads a partial file.
        pq.write_table(make_arrow_table(table_name, rows), table_dir / "_draft")
        (table_dir / "_draft").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def create_input_table(
    spark: SparkSession, base_dir: Path, table_name: str, rows: Iterable[Mapping]
) -> InputTable:
    """Create an input table in a unique subdirectory of ``base_dir``."""
    return InputTable.within(
        spark, deliver(base_dir / uuid.uuid4().hex, **{table_name: rows}), table_name
    )


def to_unix_seconds(dt: datetime) -> int:
    return int(dt.replace(tzinfo=timezone.utc).timestamp())


def departure(planned: datetime | str, delay: int | None = 0, **other) -> dict:
    """Build a departure row with the columns of every table that stores departures."""
    planned = datetime.fromisoformat(planned) if isinstance(planned, str) else planned
    actual = None if delay is None else planned + timedelta(minutes=delay)
    query_group = TRACKED_SERVICE_GROUPS.get(other.get("service_name"), "2_5")
    return {
        "query_date_unix": to_unix_seconds(planned),
        "origin_id": 1,
        "service_name": "Urban 2n",
        "destination_name": "Tansy Vale",
        "planned_departure_date": f"{planned:%d/%m/%Y}",
        "planned_departure_time": f"{planned:%H:%M}",
        "actual_departure_date": actual and f"{actual:%d/%m/%Y}",
        "actual_departure_time": actual and f"{actual:%H:%M}",
        "is_cancelled": "False",
        "lines_query_group": query_group,
        "file_path": f"{planned:%Y/%m/%Y%m%d}/{query_group}/{planned:%Y%m%d_%H%M%S}_c1.csv",
        "landed_unix": to_unix_seconds(planned),
        **other,
    }


def add_row_ids(rows: Iterable[Mapping], id_column: str) -> list[dict]:
    return [{**row, id_column: row_id} for row_id, row in enumerate(rows)]


def route(route_id: int, service_name: str, stops: Iterable[int]) -> list[dict]:
    return [
        {
            "route_id": route_id,
            "service_name": service_name,
            "stop_seq": stop_seq,
            "origin_id": stop_id,
        }
        for stop_seq, stop_id in enumerate(stops, start=1)
    ]


def tracked_services() -> list[dict]:
    return [
        {"service_name": name, "lines_query_group": group}
        for name, group in TRACKED_SERVICE_GROUPS.items()
    ]


def response(body: str | None, **other) -> dict:
    defaults = {
        "origin_id": 1,
        "query_date_unix": 1744100000,
        "lines_query_group": "2_5",
        "status_code": 200,
    }
    return {**defaults, "body": body, **other}


def make_response_body(departures: Iterable[Mapping]) -> str:
    records = [
        {feed_field: row.get(column) for column, feed_field in FEED_NAMES.items()}
        | {"IsCancelled": {"True": True, "False": False}.get(row["is_cancelled"])}
        for row in departures
    ]
    return json.dumps({"Result": {"Departures": records}})


def make_collector_file(
    rows: Iterable[Mapping],
    columns: Iterable[str] = tuple(HEADER_NAMES),
    line_end: str = "\n",
) -> str:
    columns, buffer = list(columns), io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_end)
    writer.writerow(HEADER_NAMES.get(column, column) for column in columns)
    writer.writerows([row.get(column) for column in columns] for row in rows)
    return buffer.getvalue()


def awkward_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all input tables, small but far dirtier than real data: ties, duplicates, nulls and malformed text."""
    rng = random.Random(seed)
    history_days = [
        date(2025, 4, 3) - timedelta(days=days_ago)
        for days_ago in (*range(1, 12), 13, 14, 15, 28, 29, 84, 85)
    ]
    history = [
        _inject_dirty_values(rng, _generate_departure(rng, day))
        for day in history_days
        for _ in range(120)
    ]
    history += [
        _generate_departure(rng, day) for day in (date(1999, 12, 31), date(2040, 2, 29))
    ]
    history += [
        departure(f"2025-01-20 0{hour}:00", 0) for hour in (5, 6, 7, 8, 9, 9, 9)
    ]
    history += rng.choices(history, k=150)

    extracts = _generate_polls(
        rng,
        [date(2025, 3, 30), date(2025, 4, 2), date(2025, 4, 4)],
        most=6,
        interval=300,
    )
    snapshots = [
        _inject_filing_errors(rng, row)
        for row in _generate_polls(rng, [date(2025, 3, 30), date(2025, 4, 6)], 30, 120)
    ]
    listings = [
        {
            "origin_id": rng.choice([None, 1, 1, 2, 3, 4, 5, 9]),
            "register_name": "register",
            "stop_name": rng.choice(
                [
                    None,
                    "Zed",
                    "abbey",
                    "Ébène",
                    "\U0001f68f",
                    "\uff21",
                    *DESTINATIONS[:8],
                ]
            ),
            "latitude": rng.choice([None, float("nan"), 51.1, 51.1004]),
            "longitude": rng.choice([None, float("nan"), None, -31.2, -31.2031]),
        }
        for _ in range(20)
    ]
    routes = [
        (name, [1, *rng.sample(range(2, 9), 4)])
        for name in [*TRACKED_SERVICE_GROUPS, "Urban 2n", "Rural 7"]
    ]
    lines = ["2", "104", "R", "90"]
    return {
        "departures": history,
        "daily_extracts": add_row_ids(extracts, "extract_row_id"),
        "poll_snapshots": add_row_ids(snapshots, "snapshot_id"),
        "api_responses": _generate_responses(rng),
        "snapshot_files": _generate_collector_files(rng),
        "route_stops": [
            row
            for route_id, route_spec in enumerate(routes)
            for row in route(route_id, *route_spec)
        ],
        "stop_list_files": _generate_stop_lists(),
        "stop_listings": listings,
        "tracked_services": tracked_services(),
        "line_names": [
            {"line": line, "descriptive_name": f"Line, {line}", "colour": "#102030"}
            for line in lines
        ],
    }


def _generate_departure(rng: random.Random, day: date) -> dict:
    planned_time = rng.choice(
        [
            "01:30",
            "04:59",
            "05:00",
            "06:59",
            "07:00",
            "12:14",
            "12:15",
            "23:29",
            "23:30",
            "23:58",
        ]
    )
    return departure(
        datetime.combine(day, time.fromisoformat(planned_time)),
        rng.choice(
            [
                None,
                -121,
                -120,
                -1,
                0,
                0,
                1,
                2,
                3,
                4,
                5,
                6,
                7,
                10,
                15,
                16,
                60,
                61,
                120,
                121,
                1441,
            ]
        ),
        origin_id=rng.choice([1, 1, 1, 2, 3, 4, 5, 6]),
        service_name=rng.choice(
            list(TRACKED_SERVICE_GROUPS)
            if rng.random() < 0.9
            else UNTRACKED_SERVICE_NAMES
        ),
        destination_name=(
            "Tansy Vale" if rng.random() < 0.8 else rng.choice(DESTINATIONS)
        ),
        is_cancelled=rng.choice(CANCELLED_FLAG_VALUES),
        occupancy_status=rng.choice([None, "", "Empty"]),
    )


def _inject_dirty_values(rng: random.Random, row: dict) -> dict:
    dirty_values = {
        "planned_departure_date": BAD_DATES,
        "planned_departure_time": BAD_TIMES,
        "actual_departure_date": [None, *BAD_DATES],
        "actual_departure_time": [None, *BAD_TIMES],
        "lines_query_group": ["Rapid"],
    }
    return row | {
        column: rng.choice(values)
        for column, values in dirty_values.items()
        if rng.random() < 0.02
    }


def _generate_polls(
    rng: random.Random, days: list[date], most: int, interval: int
) -> list[dict]:
    """Generate up to ``most`` polls per departure, in random order, with changing estimates and tied timestamps."""
    polls = []
    for day in days * 40:
        row = _inject_dirty_values(rng, _generate_departure(rng, day))
        poll_unix = row["query_date_unix"] + rng.choice([-7200, -3840, -3720, 0, 60])
        for _ in range(rng.randint(1, most)):
            if rng.random() < 0.3:
                estimate = f"12:{rng.randint(14, 40)}"
                row = row | {
                    "actual_departure_time": estimate,
                    "is_cancelled": rng.choice(CANCELLED_FLAG_VALUES),
                }
            polls.append(row | {"query_date_unix": poll_unix})
            poll_unix -= rng.choice([0, interval, interval, 2 * interval])
    rng.shuffle(polls)
    return polls


def _inject_filing_errors(rng: random.Random, row: dict) -> dict:
    bad_paths = [
        "",
        "x",
        "2025/04/20250406",
        "2025/02/20250231/2_5/a.csv",
        "2025/04/20250406/Rapid",
        "//20250330/2_5//",
    ]
    dirty_values = {
        column: [None] for column in HEADER_NAMES if column != "origin_id"
    } | {"file_path": bad_paths}
    row = row | {
        column: rng.choice(values)
        for column, values in dirty_values.items()
        if rng.random() < 0.02
    }
    cutoff_unix = (row["landed_unix"] // 86400 + 1) * 86400 + 3 * 3600
    return row | {
        "landed_unix": rng.choice(
            [row["landed_unix"], cutoff_unix - 1, cutoff_unix - 1, cutoff_unix]
        )
    }


def _generate_responses(rng: random.Random) -> list[dict]:
    # Synthetic response bodies that simulate gateway errors and dropped connections.
    bad_bodies = [
        None,
        "",
        "<html></html>",
        "{}",
        '{"Result":null}',
        '{"Result":{"Departures":[]}}',
        '{"Result":{"Dep',
    ]
    around_local_midnight = to_unix_seconds(datetime(2025, 4, 8, 22))
    responses = []
    for _ in range(300):
        departures = [
            _generate_departure(rng, date(2025, 4, rng.choice([8, 9])))
            for _ in range(3)
        ]
        responses.append(
            response(
                (
                    make_response_body(departures + departures[:1])
                    if rng.random() < 0.6
                    else rng.choice(bad_bodies)
                ),
                origin_id=rng.choice([1, 1, 2, 3]),
                query_date_unix=around_local_midnight + 60 * rng.randrange(120),
                lines_query_group=rng.choice(["2_5", "Rapid", "007", ""]),
                status_code=rng.choice([200] * 8 + [None, 503]),
            )
        )
    responses = add_row_ids(responses, "response_id")
    return responses + rng.choices(responses, k=60)


def _generate_collector_files(rng: random.Random) -> list[dict]:
    files = []
    for file_index, day in enumerate(
        [date(2025, 1, 12), date(2025, 1, 13), date(2025, 1, 14)] * 8
    ):
        rows = [_generate_departure(rng, day) for _ in range(25)]
        rows = [row for row in rows if "\n" not in row["destination_name"]]
        for dirty_value in rng.sample([None, "n/a", " 12", "1.0", "9" * 19, "-5"], 3):
            rows.append(
                rng.choice(rows)
                | {rng.choice(["query_date_unix", "origin_id"]): dirty_value}
            )
        column_layouts = [
            list(HEADER_NAMES),
            list(HEADER_NAMES)[:-1],
            list(reversed(HEADER_NAMES)),
        ]
        text = make_collector_file(
            rows, rng.choice(column_layouts), rng.choice(["\n", "\r\n"])
        )
        header, first_line = text.splitlines()[:2]
        # Simulate corruption: blank lines, a duplicate header, an extra field or a truncated line.
        text += rng.choice(
            [
                "",
                "\n\n",
                f"{header}\n",
                f"{first_line},surplus\n",
                first_line[:30],
                '1,1,"open',
            ]
        )
        query_group = rng.choice(["2_5", "Rapid"])
        files.append(
            {
                "file_path": f"{day:%Y/%m/%Y%m%d}/{query_group}/{file_index:03d}.csv",
                "file_text": text,
            }
        )
    files.append({"file_path": "2025/01/20250112/2_5/empty.csv", "file_text": ""})
    files.append(
        {
            "file_path": "2025/01/20250112/2_5/header.csv",
            "file_text": make_collector_file([]),
        }
    )
    files.append({"file_path": "stray.csv", "file_text": files[0]["file_text"]})
    return files


def _generate_stop_lists() -> list[dict]:
    # The first four files are valid; the rest are deliberately malformed.
    texts = [
        '{"Urban 2n": [1, null, 3, 1, 2], "Rapid R1": [], "Rapid R2": null}',
        '\n{\n "Urban 5p": [7],\n "Urban 2n ": [1],\n "Urban 5p": [4, -9]\n}\n',
        '{"Urban 2n": [2, 6], "Urban 104a": [1], "Urban 104a": null}',
        "{}",
        '{"Urban 2n": [1, 2',
        '{"Urban 2n": [1]} trailing',
        '{"Urban 2n": [1]}{"Urban 5p": [1]}',
        '{"Urban 2n": [1.0]}',
        '{"Urban 2n": ["1"]}',
        '{"Urban 2n": [true]}',
        '{"Urban 2n": [[1]]}',
        '{"Urban 2n": 1, "Urban 5p": [1]}',
        '{"Urban 2n": ""}',
        "{'Urban 2n': [1]}",
        '[{"Urban 2n": [1]}]',
        '{"Urban 2n":[1]}],"x":[1',
        "null",
        "",
    ]
    return [
        {"file_name": f"list_{file_index:02d}.json", "file_text": text}
        for file_index, text in enumerate(texts)
    ]
