"""Test ingestion of raw API responses, collector files and whitelist files. All corrupt input is synthetic."""

from __future__ import annotations

import csv
import json
import re
from collections import Counter

from stopclock.collection.compaction import (
    filter_retained_polls,
    recent_polls,
    build_tracked_lookup,
    filter_in_scope_polls,
)
from stopclock.collection.responses import validate_responses, extract_sightings
from stopclock.plans import queries
from stopclock.plans.ingest import invalid_stop_list_table, malformed_line_table
from stopclock.plans.maintain_history import removed_row_table
from stopclock.sources.schemas import (
    DEPARTURE_KEY,
    DEPARTURES_SCHEMA,
    HEADER_NAMES,
    SNAPSHOT_SCHEMA,
)
from tests.comparing import assert_same_rows, create_duckdb_session
from tests.made_up import departure, frame, add_row_ids, response, tracked_services

VALID_BODY = '{"Result":{"Departures":[{"ServiceName":"Urban 2n"}]}}'
# Synthetic response bodies, most of them deliberately malformed.
EXPECTED_FAILURE_REASONS = {
    VALID_BODY: None,
    f" \n{VALID_BODY}\r\n": None,
    '{"complete":false,"damage":1,"Result":{"Notices":7,"Departures":[1,null,"x"]}}': None,
    '{"Result":null,"Result":{"Departures":[{"a":1,"a":2}]}}': None,
    '{"Result":{"Departures":[]}}': "empty_list",
    '{"Result":{"departures":[{}]}}': "no_departures",
    '{"Result":{"Departures":{"ServiceName":"x"}}}': "no_departures",
    '{"Result":{"Departures":"[{}]"}}': "no_departures",
    '{"result":{"Departures":[{}]}}': "no_result",
    '{"Result":[{"Departures":[{}]}]}': "no_result",
    '{"Result":""}': "no_result",
    json.dumps({"Result": '{"Departures":[{}]}'}): "no_result",
    VALID_BODY[:-1]: "bad_json",
    VALID_BODY + "}": "bad_json",
    VALID_BODY + "]}": "bad_json",
    VALID_BODY + " trailing": "bad_json",
    f"{VALID_BODY},{VALID_BODY}": "bad_json",
    f"[{VALID_BODY}]": "bad_json",
    json.dumps(VALID_BODY): "bad_json",
    VALID_BODY.replace('"', "'"): "bad_json",
    VALID_BODY.replace('"Urban 2n"', "NaN"): "bad_json",
    VALID_BODY.replace('"Urban 2n"', "tru"): "bad_json",
    VALID_BODY.replace("Urban ", "Urban\n"): "bad_json",
    VALID_BODY.replace("}]", "},]"): "bad_json",
    "null": "bad_json",
    " ": "bad_json",
    None: "bad_json",
}


def fetch_rows(data_dir: str, query: str) -> list[tuple]:
    return create_duckdb_session(data_dir).sql(query).fetchall()


def parse_lines_by_brute_force(data_dir: str) -> list[dict]:
    def is_null_or_int64(text: str | None) -> bool:
        return (
            text is None
            or bool(re.fullmatch(r"[+-]?[0-9]+", text))
            and -(2**63) <= int(text) < 2**63
        )

    records = []
    for path, text in fetch_rows(data_dir, "FROM snapshot_files"):
        header, *lines = re.split(r"\r?\n", text)
        for line_no, line in enumerate(lines, start=2):
            if not line:
                continue
            names, fields = header.split(","), next(csv.reader([line]))
            values = {
                column: dict(zip(names, fields)).get(name) or None
                for column, name in HEADER_NAMES.items()
            }
            numbers = {
                column: values[column] for column in ("query_date_unix", "origin_id")
            }
            if line.count('"') % 2 or len(fields) != len(names):
                status, values = "bad_fields", dict.fromkeys(SNAPSHOT_SCHEMA)
            elif not all(map(is_null_or_int64, numbers.values())):
                status, values = "bad_number", dict.fromkeys(SNAPSHOT_SCHEMA)
            else:
                status, values = "ok", values | {
                    column: text and int(text) for column, text in numbers.items()
                }
            group = dict(enumerate(path.split("/"))).get(3)
            records.append(
                dict(
                    file_path=path,
                    line_no=line_no,
                    status=status,
                    lines_query_group=group,
                    **values,
                )
            )
    return records


def parse_stop_lists_by_brute_force(data_dir: str) -> dict[str, dict | None]:
    def parse_file(text: str) -> dict | None:
        try:
            stop_lists = {
                service: [] if ids is None else ids
                for service, ids in json.loads(text).items()
            }
        except (ValueError, AttributeError):
            return None
        is_valid = all(
            type(ids) is list and {*map(type, ids)} <= {int, type(None)}
            for ids in stop_lists.values()
        )
        return stop_lists if is_valid else None

    return {
        name: parse_file(text)
        for name, text in fetch_rows(data_dir, "FROM stop_list_files")
    }


def listed_stops_by_brute_force(data_dir: str) -> set[tuple]:
    return {
        (name, service, stop, ids.index(stop) + 1)
        for name, stop_lists in parse_stop_lists_by_brute_force(data_dir).items()
        for service, ids in (stop_lists or {}).items()
        for stop in ids
        if stop is not None
    }


def test_response_validation_reports_first_failed_check(spark):
    rows = [response(body) for body in EXPECTED_FAILURE_REASONS] + [
        response(VALID_BODY, status_code=code) for code in (None, 500)
    ]
    validated = validate_responses(
        frame(spark, "api_responses", add_row_ids(rows, "response_id"))
    )
    reasons = [row.reason for row in validated.orderBy("response_id").collect()]
    assert dict(zip(EXPECTED_FAILURE_REASONS, reasons)) == EXPECTED_FAILURE_REASONS
    assert reasons[-2:] == ["request_failed", "bad_status"]


def test_extracts_one_sighting_per_array_element(spark):
    elements = [
        {
            "IsCancelled": True,
            "DestinationName": ' "é"\n',
            "Extra": {"ServiceName": "no"},
        },
        None,
        5,
        {},
    ]
    rows = [response(json.dumps({"Result": {"Departures": elements}}), response_id=1)]
    sightings = extract_sightings(
        validate_responses(frame(spark, "api_responses", rows))
    )
    expected = [
        (0, None, ' "é"\n', "True"),
        *((position, None, None, None) for position in (1, 2, 3)),
    ]
    assert_same_rows(
        sightings.select(
            "list_position", "service_name", "destination_name", "is_cancelled"
        ),
        expected,
    )


def test_compaction_retains_every_fifth_poll_of_same_day_tracked_departures(spark):
    file_path = departure("2025-04-05 23:58")["file_path"]
    rows = [
        departure("2025-04-05 23:58", 5, query_date_unix=poll_time)
        for poll_time in [*range(30), 29]
    ]
    rows += [
        departure("2025-04-06 05:00", file_path=file_path),
        departure("2025-04-05 12:00", service_name="Rapid R1", file_path=file_path),
        departure("2025-04-05 12:00", destination_name=None),
        departure("2025-04-05 12:00", query_date_unix=None),
    ]
    tracked = build_tracked_lookup(frame(spark, "tracked_services", tracked_services()))
    snapshots = frame(spark, "poll_snapshots", add_row_ids(rows, "snapshot_id"))
    retained = filter_retained_polls(
        recent_polls(filter_in_scope_polls(snapshots, tracked))
    )
    assert_same_rows(
        retained.select("poll_rank", "snapshot_id"),
        [(0, 29), (5, 25), (10, 20), (15, 15), (20, 10)],
    )


def test_loaded_snapshot_files_match_brute_force(spark, data_dir, warehouse):
    expected = parse_lines_by_brute_force(data_dir)
    assert {line["status"] for line in expected} == {"ok", "bad_fields", "bad_number"}
    assert_same_rows(
        queries.load_snapshot_files(spark, data_dir, warehouse.root),
        (row.values() for row in expected),
    )

    text_by_path = dict(fetch_rows(data_dir, "FROM snapshot_files"))
    for line in malformed_line_table(warehouse).read().collect():
        assert (
            line.raw_line
            == re.split(r"\r?\n", text_by_path[line.file_path])[line.line_no - 1]
        )


def test_backfill_recovers_latest_record_per_departure(spark, data_dir):
    tracked = set(fetch_rows(data_dir, "FROM tracked_services"))
    whitelist = set(
        fetch_rows(data_dir, "SELECT service_name, origin_id FROM route_stops")
    )
    latest = {}
    for line in sorted(
        parse_lines_by_brute_force(data_dir),
        key=lambda line: (line["file_path"], line["line_no"]),
    ):
        key = tuple(line[column] for column in DEPARTURE_KEY)
        service = line["service_name"]
        if (
            None in (*key, line["query_date_unix"])
            or (service, line["lines_query_group"]) not in tracked
        ):
            continue
        is_same_day = (
            "".join(reversed(line["planned_departure_date"].split("/")))
            == line["file_path"].split("/")[2]
        )
        if is_same_day and (service, line["origin_id"]) in whitelist:
            latest[key] = max(
                latest.get(key, line),
                line,
                key=lambda record: record["query_date_unix"],
            )
    assert latest
    expected = [
        [line[column] for column in DEPARTURES_SCHEMA] for line in latest.values()
    ]
    assert_same_rows(queries.backfill_with_resume(spark, data_dir), expected)


def test_loaded_stop_lists_match_brute_force(spark, data_dir, warehouse):
    assert_same_rows(
        queries.load_stop_lists(spark, data_dir, warehouse.root),
        listed_stops_by_brute_force(data_dir),
    )
    invalid = [
        (name,)
        for name, stop_lists in parse_stop_lists_by_brute_force(data_dir).items()
        if stop_lists is None
    ]
    assert_same_rows(invalid_stop_list_table(warehouse).read(), invalid)


def test_whitelist_revision_splits_history_into_retained_and_removed_rows(
    spark, data_dir, warehouse
):
    old = set(fetch_rows(data_dir, "SELECT service_name, origin_id FROM route_stops"))
    new = {row[1:3] for row in listed_stops_by_brute_force(data_dir)}
    history = fetch_rows(data_dir, "FROM departures")
    row_counts = Counter((row[2], row[1]) for row in history)
    diff = {"kept": old & new, "added": new - old, "removed": old - new}

    changes = queries.revise_whitelist(spark, data_dir, warehouse.root)
    assert_same_rows(
        changes,
        [
            (*pair, change, row_counts[pair])
            for change, pairs in diff.items()
            for pair in pairs
        ],
    )
    for table, is_whitelisted in (
        (warehouse.history, True),
        (removed_row_table(warehouse), False),
    ):
        expected = [
            row for row in history if ((row[2], row[1]) in new) == is_whitelisted
        ]
        assert_same_rows(table.read().select(*DEPARTURES_SCHEMA), expected)
