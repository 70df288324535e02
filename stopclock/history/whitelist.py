"""Parse and compare whitelists, which define the stops at which each service is measured."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopclock.functions.evaluation import evaluate_once
from stopclock.functions.json_text import read_json_exactly
from stopclock.operators.layout import union_by_name
from stopclock.operators.lookup import LookupTable
from stopclock.operators.ranking import first_per_key
from stopclock.sources.schemas import SERVICE_STOP_KEY

LISTED_STOPS_SCHEMA = {
    "file_name": "string",
    "service_name": "string",
    "origin_id": "bigint",
    "stop_seq": "int",
}


def build_whitelist_lookup(listed_stops: DataFrame) -> LookupTable:
    """Build a lookup of distinct (service, stop) pairs. Its size is measured because it grows with the network."""
    return LookupTable.of_keys(listed_stops, SERVICE_STOP_KEY)


def parse_stop_list_files(stop_list_files: DataFrame) -> DataFrame:
    """Return each valid file's (service, stop) pairs, with the stop's first position in its list.

    Each file is a JSON object mapping service names to stop ids. For duplicate keys, the last list is used.
    """
    entries = stop_list_files.select(
        "file_name",
        F.posexplode(_parse_stop_list_json()).alias(
            "member_no", "service_name", "origin_ids"
        ),
    )
    deduplicated = first_per_key(
        entries, ["file_name", "service_name"], [F.desc("member_no")]
    )
    return (
        deduplicated.select(
            "file_name",
            "service_name",
            F.posexplode("origin_ids").alias("index", "origin_id"),
        )
        .filter("origin_id IS NOT NULL")
        .groupBy("file_name", *SERVICE_STOP_KEY)
        .agg((F.min("index") + 1).alias("stop_seq"))
    )


def invalid_stop_lists(stop_list_files: DataFrame) -> DataFrame:
    """Return the names of files that are truncated or contain values other than integer lists."""
    parsed = stop_list_files.select(
        "file_name", evaluate_once(_parse_stop_list_json()).alias("lists")
    )
    return parsed.filter("lists IS NULL").select("file_name")


def diff_whitelists(old: DataFrame, new: DataFrame, history: DataFrame) -> DataFrame:
    """Label each pair in two whitelist versions as added, removed or kept, and count its history rows."""
    tagged_keys = union_by_name(
        [
            df.select(*SERVICE_STOP_KEY, F.lit(source).alias("source"))
            for source, df in {"old": old, "new": new, "history": history}.items()
        ]
    )
    in_old, in_new = (
        F.bool_or(F.col("source") == version) for version in ("old", "new")
    )
    pairs = tagged_keys.groupBy(*SERVICE_STOP_KEY).agg(
        F.when(in_old & in_new, "kept")
        .when(in_old, "removed")
        .when(in_new, "added")
        .alias("change_kind"),
        F.count_if(F.col("source") == "history").alias("history_rows"),
    )
    return pairs.filter("change_kind IS NOT NULL")


def _parse_stop_list_json() -> Column:
    return read_json_exactly(F.col("file_text"), "map<string, array<bigint>>")
