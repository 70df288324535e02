"""Columns and schemas of the input tables. The library never uses schema inference."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]
"""Ordered mapping of column names to SQL types."""

# Natural key of a departure. String values are compared exactly.
DEPARTURE_KEY = (
    "origin_id",
    "service_name",
    "destination_name",
    "planned_departure_date",
    "planned_departure_time",
)

# The values that each poll reports for a departure.
ESTIMATE_COLUMNS = ("actual_departure_date", "actual_departure_time", "is_cancelled")

# Key of a whitelist entry.
SERVICE_STOP_KEY = ("service_name", "origin_id")

# Departures with the same key share many other values, so clustering by it improves compression.
SERVICE_DESTINATION_KEY = ("service_name", "destination_name")

# Maps departure columns to their field names in the feed's JSON and in collector files.
FEED_NAMES = {
    "service_name": "ServiceName",
    "destination_name": "DestinationName",
    "sys_planned_departure_date": "SysPlannedDepartureDate",
    "sys_actual_departure_date": "SysActualDepartureDate",
    "transport_mode": "TransportMode",
    "occupancy_status": "OccupancyStatus",
    "planned_departure_date": "PlannedDepartureDate",
    "planned_departure_time": "PlannedDepartureTime",
    "actual_departure_date": "ActualDepartureDate",
    "actual_departure_time": "ActualDepartureTime",
    "is_cancelled": "IsCancelled",
}
HEADER_NAMES = {
    "query_date_unix": "QueryDateUnix",
    "origin_id": "OriginId",
    **FEED_NAMES,
}


def make_uniform_schema(sql_type: str, *names: str) -> Schema:
    """Build a schema in which every column has type ``sql_type``."""
    return dict.fromkeys(names, sql_type)


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in schema.items())


SNAPSHOT_SCHEMA = {
    "query_date_unix": "bigint",
    "origin_id": "bigint",
    **make_uniform_schema("string", *FEED_NAMES),
}

DEPARTURES_SCHEMA = {
    **{
        name: SNAPSHOT_SCHEMA[name]
        for name in ("query_date_unix", *DEPARTURE_KEY, *ESTIMATE_COLUMNS)
    },
    "lines_query_group": "string",
}

INPUT_SCHEMAS: Mapping[str, Schema] = {
    "departures": DEPARTURES_SCHEMA,
    "poll_snapshots": {
        "snapshot_id": "bigint",
        "file_path": "string",
        "landed_unix": "bigint",
        **SNAPSHOT_SCHEMA,
    },
    "daily_extracts": {
        "extract_row_id": "bigint",
        **SNAPSHOT_SCHEMA,
        "lines_query_group": "string",
    },
    "api_responses": {
        **make_uniform_schema("bigint", "response_id", "origin_id", "query_date_unix"),
        "lines_query_group": "string",
        "status_code": "int",
        "body": "string",
    },
    "snapshot_files": make_uniform_schema("string", "file_path", "file_text"),
    "route_stops": {
        "route_id": "bigint",
        "service_name": "string",
        "stop_seq": "int",
        "origin_id": "bigint",
    },
    "stop_list_files": make_uniform_schema("string", "file_name", "file_text"),
    "stop_listings": {
        "origin_id": "bigint",
        **make_uniform_schema("string", "register_name", "stop_name"),
        **make_uniform_schema("double", "latitude", "longitude"),
    },
    "tracked_services": make_uniform_schema(
        "string", "service_name", "lines_query_group"
    ),
    "line_names": make_uniform_schema("string", "line", "descriptive_name", "colour"),
}

# The columns of each input table that jobs require to be non-null.
NOT_NULL_COLUMNS = {
    **{table: tuple(schema) for table, schema in INPUT_SCHEMAS.items()},
    "departures": ("query_date_unix", *DEPARTURE_KEY, "lines_query_group"),
    "poll_snapshots": ("snapshot_id", "file_path", "landed_unix", "origin_id"),
    "daily_extracts": (
        "extract_row_id",
        "query_date_unix",
        *DEPARTURE_KEY,
        "lines_query_group",
    ),
    "api_responses": (
        "response_id",
        "origin_id",
        "query_date_unix",
        "lines_query_group",
    ),
    "stop_listings": ("register_name",),
}
