"""Raw trip lines (``source_file``, ``line_no``, ``value``) into typed trips, with the rejects kept apart.

A line carries 13 comma-separated fields in trip column order. It becomes a trip when it has at least
12 fields, fields 2 and 3 are UTC instants written strictly in one of the caller's patterns (``yyyy-MM-dd HH:mm:ss``
if none is given) and fields 8 to 11 are plain decimal numbers. Everything runs as column expressions, so parsing is a map-only stage.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.functions.timecols import whole_minutes_between

MIN_FIELDS = 12
TIMESTAMPS = ("yyyy-MM-dd HH:mm:ss",)
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# One CSV field followed by its comma: either a quoted field (doubled quotes inside) or bare text.
# The possessive quantifiers keep a field of any length from exhausting the stack.
CSV_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*),'

COORDINATES = ["start_lat", "start_lng", "end_lat", "end_lng"]
TRIP_COLUMNS = [
    "source_file", "line_no", "ride_id", "start_station", "end_station", "started_at", "ended_at",
    "start_lat", "start_lng", "end_lat", "end_lng", "duration_min",
]


def split_plain(value: Column) -> Column:
    """Split at every comma; quotes mean nothing and empty trailing fields stay."""
    return F.split(value, ",", -1)


def split_quoted(value: Column) -> Column:
    """Split as standard CSV after removing one trailing carriage return.

    A field wrapped in double quotes may hold commas; two double quotes inside stand for one.
    """
    line = F.regexp_replace(value, r"\r\z", "")
    raw = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(CSV_FIELD_PATTERN), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) > 1),
            F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
        ).otherwise(f),
    )


def _shape(pattern: str) -> str:
    """A regular expression for a pattern of digits: one digit for each letter, quoted parts as they are."""
    parts = [re.escape(p) for p in pattern.split("'")]
    return "^" + "".join(p if i % 2 else re.sub("[A-Za-z]", "[0-9]", p) for i, p in enumerate(parts)) + r"\z"


def _utc_instant(text: Column, patterns: Sequence[str]) -> Column:
    return F.coalesce(*[F.when(
        text.rlike(_shape(p)), F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(f"{p}X"))) for p in patterns])


def _decimal(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_PATTERN), text.cast("double"))


def with_fields(lines: DataFrame, quoted: bool = False, timestamps: Sequence[str] = TIMESTAMPS) -> DataFrame:
    """Lines plus their typed candidate fields and ``reason``: null when the line is a trip."""
    def typed(f: Column) -> Column:
        return F.struct(
            F.size(f).alias("n_fields"), F.get(f, 0).alias("ride_id"),
            F.get(f, 4).alias("start_station"), F.get(f, 6).alias("end_station"),
            _utc_instant(F.get(f, 2), timestamps).alias("started_at"), _utc_instant(F.get(f, 3), timestamps).alias("ended_at"),
            *[_decimal(F.get(f, i)).alias(name) for i, name in enumerate(COORDINATES, 8)],
        )

    # The generator splits and types a line once; a filter on plain columns would be copied below the parsing.
    fields = split_quoted(F.col("value")) if quoted else split_plain(F.col("value"))
    df = lines.select("*", F.inline(F.transform(F.array(fields), typed)))
    reason = (
        F.when(F.col("n_fields") < MIN_FIELDS, "too_few_fields")
        .when(F.col("started_at").isNull() | F.col("ended_at").isNull(), "bad_timestamp")
        .when(F.greatest(*[F.col(c).isNull() for c in COORDINATES]), "bad_coordinate")
    )
    return df.withColumns({"reason": reason, "duration_min": whole_minutes_between("started_at", "ended_at")})


def parse_trip_lines(lines: DataFrame, quoted: bool = False, timestamps: Sequence[str] = TIMESTAMPS) -> DataFrame:
    """Typed trips from the lines that parse; every other line is dropped silently."""
    return with_fields(lines, quoted, timestamps).filter(F.col("reason").isNull()).select(*TRIP_COLUMNS)


def reject_trip_lines(lines: DataFrame, quoted: bool = False, timestamps: Sequence[str] = TIMESTAMPS) -> DataFrame:
    """The lines the parser drops, each with the first rule it breaks."""
    return with_fields(lines, quoted, timestamps).filter(F.col("reason").isNotNull()).select(
        "source_file", "line_no", "value", "reason"
    )
