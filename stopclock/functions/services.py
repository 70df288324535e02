"""Column functions for parsing service names and the cancellation flag.

In ``Urban 14a`` the service is ``14a`` and the line is ``14``; in ``Rapid R2`` they are ``R2`` and
``R``. Case is preserved, and a double space produces an empty second token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels are zero-padded to these widths so that 2n sorts before 14a.
SERVICE_SORT_WIDTH = 3
LINE_SORT_WIDTH = 2

# Matches the first token, a space, the line (captured), and the last character of the second token.
_LINE_PATTERN = "^[^ ]* ([^ ]*)[^ ]"


def extract_service(service_name: Column) -> Column:
    """Return the second token of a service name, or null if it is missing or empty."""
    return F.nullif(_second_token(service_name), F.lit(""))


def extract_line(service_name: Column) -> Column:
    """Return the line from a service name, or null if it is missing or empty."""
    return F.nullif(F.regexp_extract(service_name, _LINE_PATTERN, 1), F.lit(""))


def sortable_service(service_name: Column) -> Column:
    """Return the service zero-padded for sorting; null only if the name has no second token."""
    return zero_pad(_second_token(service_name), SERVICE_SORT_WIDTH)


def sortable_line(service_name: Column) -> Column:
    """Return the line zero-padded for sorting; null only if the name has no second token."""
    return zero_pad(drop_last_character(_second_token(service_name)), LINE_SORT_WIDTH)


def zero_pad(text: Column, width: int) -> Column:
    """Left-pad ``text`` with zeros to ``width``. Unlike ``lpad``, this never truncates."""
    return F.concat(F.repeat(F.lit("0"), width - F.length(text)), text)


def drop_last_character(text: Column) -> Column:
    """Return ``text`` without its last character."""
    return F.left(text, F.length(text) - 1)


def is_running(is_cancelled: Column) -> Column:
    """Return true unless the departure's cancellation flag is exactly ``'True'``."""
    return ~is_cancelled.eqNullSafe("True")


def _second_token(text: Column) -> Column:
    return F.when(
        text.contains(" "), F.substring_index(F.substring_index(text, " ", 2), " ", -1)
    )
