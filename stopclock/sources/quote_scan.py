"""Detect multiline CSV records of any length in files that are split across many tasks.

A line with an odd number of quotes toggles the quote state (the ``turns`` column), so a multiline record
runs from one toggling line to the next. A prefix sum over the toggles numbers these candidate spans (the
``stretch`` column). Each line is independently checked for validity at its position in a record and its
delimiters are counted, so a span can be validated from aggregates without collecting its text.

With quote parity alone, one stray quote would invert the state for the rest of the file. A second scan
therefore resets the state after every invalid span. The result matches a sequential parser that tries
to read a record at each line and, on failure, skips only that line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopclock.functions.csv_text import has_unclosed_quote, split_raw_fields
from stopclock.operators.sequences import with_previous_value, with_running_sum
from stopclock.workspace import materialize

# Number of a file's lines, or spans, that one task scans sequentially.
SCAN_WIDTH = 1 << 16

_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^,"]*+)'
_RECORD_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"
_FILE_KEY = ["file_path"]


def find_multiline_record_spans(lines: DataFrame) -> DataFrame:
    """Return ``file_path``, ``first_no`` and ``last_no`` for each well-formed multiline record with ``width`` fields.

    ``lines`` must have ``file_path``, ``line_no``, ``line`` and the file's ``width``. Returned spans never overlap.
    """
    markers = with_running_sum(
        materialize(_extract_quote_markers(lines)),
        _FILE_KEY,
        "line_no",
        SCAN_WIDTH,
        "turns",
        "turn_no",
    )
    common_columns = ["file_path", "line_no", "width", "turns"]
    first_lines = markers.filter("turns = 1").selectExpr(
        *common_columns, "turn_no AS stretch", "commas_if_first AS commas"
    )
    continuation_lines = markers.selectExpr(
        *common_columns, "turn_no - turns AS stretch", "commas_if_later AS commas"
    )
    spans = (
        first_lines.union(continuation_lines)
        .groupBy("file_path", "width", "stretch")
        .agg(
            F.min("line_no").alias("first_no"),
            F.max("line_no").alias("last_no"),
            F.expr(
                "sum(turns) = 2 AND count(commas) = count(*) AND sum(commas) = width - 1 AS fits"
            ),
        )
    )
    flagged_spans = materialize(
        spans.withColumn("unfit", F.when(~F.col("fits"), F.col("stretch")))
    )
    # A line that ends one record cannot start another, so keep every other span in a run of valid spans.
    with_last_invalid = with_previous_value(
        flagged_spans, _FILE_KEY, "stretch", SCAN_WIDTH, "unfit", "last_unfit"
    )
    return with_last_invalid.filter(
        "fits AND (stretch - coalesce(last_unfit, 0)) % 2 = 1"
    ).select(*_FILE_KEY, "first_no", "last_no")


def _extract_quote_markers(lines: DataFrame) -> DataFrame:
    """Return one narrow row per line that contains a quote.

    Other lines can be skipped: they are always valid inside a quoted field and never terminate one.
    """
    line, quote = F.col("line"), F.lit('"')
    toggles_quote_state = has_unclosed_quote(line)
    return lines.filter(line.contains(quote)).select(
        "file_path",
        "line_no",
        "width",
        toggles_quote_state.cast("int").alias("turns"),
        F.when(toggles_quote_state, _count_delimiters(F.concat(line, quote))).alias(
            "commas_if_first"
        ),
        _count_delimiters(
            F.concat(quote, line, F.when(toggles_quote_state, "").otherwise(quote))
        ).alias("commas_if_later"),
    )


def _count_delimiters(text: Column) -> Column:
    return F.when(text.rlike(_RECORD_PATTERN), F.array_size(split_raw_fields(text)) - 1)
