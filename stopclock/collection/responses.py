"""Validate and flatten raw responses from the "next departures" API."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.functions.evaluation import evaluate_once
from stopclock.functions.json_text import read_json_loosely
from stopclock.functions.moments import local_date
from stopclock.sources.schemas import FEED_NAMES, SNAPSHOT_SCHEMA

HTTP_OK = 200

SIGHTINGS_SCHEMA = {
    "response_id": "bigint",
    "list_position": "int",
    "poll_date": "date",
    "lines_query_group": "string",
    **SNAPSHOT_SCHEMA,
}
POLL_ERRORS_SCHEMA = {
    "response_id": "bigint",
    "origin_id": "bigint",
    "query_date_unix": "bigint",
    "poll_date": "date",
    "lines_query_group": "string",
    "reason": "string",
}

_POLL_COLUMNS = ("response_id", "origin_id", "query_date_unix", "lines_query_group")


def validate_responses(
    responses: DataFrame, members: Iterable[str] = tuple(FEED_NAMES.values())
) -> DataFrame:
    """Return each response with its ``poll_date`` and either ``listed`` departures or a failure ``reason``.

    The reason is the first check that the response fails. Each body is parsed once, and only the
    departure fields named in ``members`` are kept. Redelivered responses are not deduplicated.
    """
    departure_fields_ddl = ", ".join(f"{field}: string" for field in members)
    parsed_body = read_json_loosely(
        F.col("body"),
        f"struct<Result: struct<Departures: array<struct<{departure_fields_ddl}>>>>",
    )
    status = F.col("status_code")
    departures = F.col("answer.Result.Departures")
    reason = (
        F.when(status.isNull(), "request_failed")
        .when(status != HTTP_OK, "bad_status")
        .when(F.col("answer").isNull(), "bad_json")
        .when(F.col("answer.Result").isNull(), "no_result")
        .when(departures.isNull(), "no_departures")
        .when(F.size(departures) == 0, "empty_list")
    )
    parsed_responses = responses.select(
        *_POLL_COLUMNS,
        status,
        evaluate_once(F.when(status == HTTP_OK, parsed_body)).alias("answer"),
    )
    poll_date = local_date(F.col("query_date_unix"))
    return parsed_responses.select(
        *_POLL_COLUMNS,
        poll_date.alias("poll_date"),
        reason.alias("reason"),
        departures.alias("listed"),
    )


def extract_sightings(validated_responses: DataFrame) -> DataFrame:
    """Explode valid responses into one snapshot row per listed departure."""
    departures = validated_responses.select(
        *_POLL_COLUMNS,
        "poll_date",
        F.posexplode("listed").alias("list_position", "element"),
    )
    snapshot_columns = {
        column: F.col("element")[field] for column, field in FEED_NAMES.items()
    }
    cancelled_flag = snapshot_columns["is_cancelled"]
    snapshot_columns["is_cancelled"] = F.when(cancelled_flag == "true", "True").when(
        cancelled_flag == "false", "False"
    )
    return departures.withColumns(snapshot_columns).select(*SIGHTINGS_SCHEMA)


def extract_poll_errors(validated_responses: DataFrame) -> DataFrame:
    """Return one error row for each response that failed validation."""
    return validated_responses.filter("reason IS NOT NULL").select(*POLL_ERRORS_SCHEMA)


def extract_poll_outcomes(responses: DataFrame) -> DataFrame:
    """Return one narrow row per response, with its failure ``reason``, if any, and its ``listed_count``.

    Deduplicating redeliveries on these rows instead of the raw responses avoids shuffling the bodies.
    """
    validated_responses = validate_responses(
        responses, members=[FEED_NAMES["service_name"]]
    )
    return validated_responses.withColumn(
        "listed_count", F.zeroifnull(F.array_size("listed"))
    ).drop("listed")
