"""Strict JSON parsing.

``from_json`` accepts single quotes, ignores anything after the first value, and returns partial results
for truncated documents. Here the text is wrapped in an envelope that parses to exactly its two expected
keys only if the text is one complete value. The keys are random, so the input cannot forge the envelope's end.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_CONTENT = uuid.uuid4().hex
_SEAL = uuid.uuid4().hex


def read_json_exactly(text: Column, schema: str) -> Column:
    """Parse a JSON document; null if it is malformed or any field does not match its type in ``schema``."""
    return _unwrap_envelope(
        F.from_json(
            _wrap_in_envelope(text), _envelope_schema(schema), _STRICT_JSON_OPTIONS
        )
    )


def read_json_loosely(text: Column, schema: str) -> Column:
    """Parse a JSON document, setting fields of the wrong type to null; null if it is malformed."""
    variant = F.try_parse_json(_wrap_in_envelope(text))
    coerced = _unwrap_envelope(
        F.try_variant_get(variant, "$", _envelope_schema(schema))
    )
    # Variant parsing is slower, so it only runs as a fallback for the few documents that need it.
    return F.coalesce(read_json_exactly(text, schema), coerced)


def _wrap_in_envelope(text: Column) -> Column:
    return F.concat(
        F.lit(f'{{"members":{{"{_CONTENT}":['), text, F.lit(f'],"{_SEAL}":[]}}}}')
    )


def _envelope_schema(schema: str) -> str:
    return f"struct<members: map<string, array<{schema}>>, damage: string>"


def _unwrap_envelope(envelope: Column) -> Column:
    def extract_document(parsed: Column) -> Column:
        members = parsed["members"]
        is_intact = (
            parsed["damage"].isNull()
            & (F.size(members) == 2)
            & members[_SEAL].isNotNull()
        )
        return F.when(
            is_intact & (F.size(members[_CONTENT]) == 1), members[_CONTENT][0]
        )

    # Transforming a single-element array parses the text once instead of once per field access.
    return F.transform(F.array(envelope), extract_document)[0]
