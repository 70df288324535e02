"""End-to-end stream from raw API response files to the marts.

The job tracks event time as the latest poll time seen. When that reaches 03:00 UTC, the previous day closes:
its departures are loaded into the warehouse history exactly once, and the marts are rebuilt. Late responses
for a closed day go to a separate table, which ``replay_responses`` could read, and have no other effect.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopclock.collection.folders import last_closed_day
from stopclock.collection.responses import validate_responses
from stopclock.functions.evaluation import all_not_null
from stopclock.functions.moments import local_date, utc_hour
from stopclock.marts.lookbacks import DEFAULT_AS_OF
from stopclock.operators.lookup import LookupTable
from stopclock.plans.aggregate import build_marts, mart_table
from stopclock.plans.live_history import History
from stopclock.plans.maintain_history import accumulate
from stopclock.plans.recover import get_latest_observed_departures
from stopclock.sources.landing import LandingFolder
from stopclock.sources.schemas import (
    INPUT_SCHEMAS,
    NOT_NULL_COLUMNS,
    make_uniform_schema,
)
from stopclock.sources.tables import InputTable
from stopclock.streaming.job import append_new_rows, filter_new_rows
from stopclock.streaming.responses import CollectResponsesJob
from stopclock.workspace import cached

# Poll times from the year 2500 onward are invalid (e.g. milliseconds) and would close all future days.
_VALID_POLL_TIME_RANGE = (0, 16_725_225_599)

_MALFORMED_LINE_SCHEMA = make_uniform_schema(
    "string", "file_path", "problem", "raw_line"
)
_LATE_RESPONSE_SCHEMA = {**INPUT_SCHEMAS["api_responses"], "poll_date": "date"}
_NO_DAY = ""


class AnswersToMarts(CollectResponsesJob):
    """Ingests responses as they land and loads each day into the history when it closes.

    Mart lookback windows end at ``as_of``, which defaults to 04:30 on the day after the last closed day.
    A response is late if its day closed in an earlier micro-batch.
    """

    name = "answers"

    def __init__(
        self,
        history: History,
        tracked_services: LookupTable,
        whitelist: LookupTable,
        stop_listings: InputTable,
        as_of: datetime | None,
    ) -> None:
        super().__init__(history.warehouse)
        self.history = history
        self.tracked = tracked_services
        self.whitelist = whitelist
        self.stop_listings = stop_listings
        self.as_of = as_of
        self.unreadable = self.table("unreadable_lines", _MALFORMED_LINE_SCHEMA, [])
        self.late = self.table("late_answers", _LATE_RESPONSE_SCHEMA, ["poll_date"])
        # This table's metadata holds the job state: the batch ID, the last day with a response, and the last closed day.
        self.last_files = self.table("last_files", {"file_path": "string"}, [])

    def follow(
        self,
        landing: LandingFolder,
        trigger_interval: str | None = None,
        end_of_input: bool = False,
    ) -> DataFrame:
        """Stream from a landing folder and return the summary mart. ``end_of_input`` closes all days once caught up."""
        self.run(landing.stream(), trigger_interval)
        landing.archive_files(
            url for (url,) in self.last_files.read().toLocalIterator()
        )
        if end_of_input:
            self.close_all_days()
        return self.result()

    def prepare(self, stream: DataFrame) -> DataFrame:
        problem = F.coalesce(
            "problem",
            F.when(~all_not_null(*NOT_NULL_COLUMNS["api_responses"]), "missing_value"),
            F.when(
                ~F.col("query_date_unix").between(*_VALID_POLL_TIME_RANGE), "bad_time"
            ),
        )
        is_valid = F.isnull("problem")
        return stream.withColumn("problem", problem).withColumns(
            {
                "raw_line": F.when(~is_valid, F.col("raw_line")),
                "poll_date": F.when(is_valid, local_date(F.col("query_date_unix"))),
                "poll_hour": utc_hour("query_date_unix"),
            }
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # Skip ingestion for a replayed batch, or its rows would count as late for the days it closed itself.
        if self.last_files.version().facts.get("batch") != batch_id:
            with cached(batch) as lines:
                self._take_in(lines, batch_id)
        if self._days_to_hand_over():
            self._hand_over()
        if loaded_through := self._handed_through():
            self.warehouse.once(f"{self.name}-marts", loaded_through, self._build_marts)

    def close_all_days(self) -> None:
        """Signal end of input and close every day that has a response. Stopping the stream alone closes no days."""
        if self._day("last_day") > self._day("closed_through"):
            self.last_files.overwrite(
                self.last_files.read(), closed_through=self._day("last_day")
            )
        if self._days_to_hand_over() or self.history.awaits_seed():
            self._hand_over()
        self._build_marts()

    def result(self) -> DataFrame:
        """Return the stored summary mart, which is empty until a day has closed."""
        return mart_table(self.warehouse, "SummaryTable").read()

    def _take_in(self, lines: DataFrame, batch_id: int) -> None:
        """Route a batch's lines to their output tables, and only then advance the job state."""
        poll_date = F.col("poll_date").cast("string")
        valid_poll_time = F.expr("if(problem IS NULL, query_date_unix, NULL)")
        is_late = poll_date <= self._day("closed_through")
        malformed_count, late_count, last_day, max_poll_time = lines.agg(
            F.count("problem"),
            F.count_if(is_late),
            F.max(poll_date),
            F.max(valid_poll_time),
        ).first()
        if malformed_count and self.unreadable.version().facts.get("batch") != batch_id:
            self.unreadable.append(lines.filter("problem IS NOT NULL"), batch=batch_id)
        if late_count:
            # Duplicates of responses that arrived on time do not count as late.
            late_df = filter_new_rows(
                self.errors,
                filter_new_rows(self.snapshots, lines.filter(is_late), ["response_id"]),
                ["response_id"],
            )
            append_new_rows(
                self.late,
                late_df.select(*_LATE_RESPONSE_SCHEMA).distinct(),
                ["response_id"],
            )
        super().store(validate_responses(lines.filter(~is_late)), batch_id)
        self.last_files.overwrite(
            lines.select("file_path").distinct(),
            batch=batch_id,
            last_day=max(self._day("last_day"), last_day or _NO_DAY),
            closed_through=max(
                self._day("closed_through"),
                (
                    _NO_DAY
                    if max_poll_time is None
                    else str(last_closed_day(max_poll_time))
                ),
            ),
        )

    def _days_to_hand_over(self) -> list[str]:
        days = {day for day, *_ in self.snapshots.version().writes_by_partition()}
        loaded_through = self._handed_through()
        closed_through = self._day("closed_through")
        return sorted(day for day in days if loaded_through < day <= closed_through)

    def _hand_over(self) -> None:
        """Load the closed days into the history, recording the high-water mark in the same commit."""
        snapshots = self.snapshots.read([(day,) for day in self._days_to_hand_over()])
        extracts = get_latest_observed_departures(snapshots, self.tracked).withColumn(
            "extract_row_id", F.col("response_id")
        )
        accumulate(
            self.history,
            extracts,
            self.whitelist,
            answers_through=self._day("closed_through"),
        )

    def _build_marts(self) -> None:
        loaded_through = self._handed_through()
        as_of_date = (
            date.fromisoformat(loaded_through) + timedelta(days=1)
            if loaded_through
            else DEFAULT_AS_OF.date()
        )
        build_marts(
            self.history,
            self.stop_listings,
            self.as_of or datetime.combine(as_of_date, DEFAULT_AS_OF.time()),
        )

    def _handed_through(self) -> str:
        return self.history.table.version().facts.get("answers_through", _NO_DAY)

    def _day(self, metadata_key: str) -> str:
        return self.last_files.version().facts.get(metadata_key, _NO_DAY)
