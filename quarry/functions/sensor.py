"""Column expressions that decode weather-station feed lines.

A line is ``<epoch seconds><TAB><record type>,<key>=<number><unit>,...`` such as
``1772686673\\t0R1,Dn=168D,Dm=190D,Dx=214D,Sn=2.8M,Sm=4.2M,Sx=5.9M``. The unit letter means
different things for different keys (and ``#`` marks an invalid reading), so values are
kept with their unit and never converted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-line shape: epoch digits, a tab, a record type without commas, then the fields.
LINE_PATTERN = r"(?s)^(\d+)\t([^,]+)(,.*)?\z"
# One field: a two-character key (a letter, then a letter or digit), '=', a number, a unit.
FIELD_PATTERN = r"(?s)^([A-Za-z][A-Za-z0-9])=(-?\d+(?:\.\d+)?)([A-Za-z#])\z"
# The average wind direction: the digits right after the first 'Dm='.
WIND_DIRECTION_PATTERN = r"Dm=(\d+)"
EPOCH_PREFIX_PATTERN = r"^(\d+)\t"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# The last second of the year 9999, where the range of timestamps ends.
LAST_EPOCH = 253402300799


def epoch_timestamp(seconds: Column) -> Column:
    """Epoch seconds as a timestamp, null beyond the range of timestamps."""
    return F.when(seconds <= LAST_EPOCH, F.timestamp_seconds(F.least(seconds, F.lit(LAST_EPOCH))))


def epoch_time(line: Column | str) -> Column:
    """The leading epoch seconds as a timestamp when the line starts with digits and a tab."""
    line = _c(line)
    digits = F.regexp_extract(line, EPOCH_PREFIX_PATTERN, 1)
    return F.when(line.rlike(EPOCH_PREFIX_PATTERN),
                  epoch_timestamp(digits.try_cast("long")))


def wind_direction(line: Column | str) -> Column:
    """The integer after the first ``Dm=`` (any unit letter ignored), null when absent."""
    digits = F.regexp_extract(_c(line), WIND_DIRECTION_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("int"))


def line_parts(line: Column | str) -> Column:
    """Struct ``(ok, epoch, record_type, fields)`` of a feed line; ``ok`` is false when the
    line does not have the record shape.

    One regex validates the line; the parts are then cut with string functions, since a
    valid line has the epoch before its first tab and the record type up to the first
    comma after it.
    """
    line = _c(line)
    rest = F.substring(line, F.instr(line, "\t") + 1, F.lit(1 << 30))
    fields = F.substring(rest, F.instr(rest, ",") + 1, F.lit(1 << 30))
    return F.struct(
        line.rlike(LINE_PATTERN).alias("ok"),
        F.substring_index(line, "\t", 1).try_cast("long").alias("epoch"),
        F.substring_index(rest, ",", 1).alias("record_type"),
        F.when(F.instr(rest, ",") == 0, F.array().cast("array<string>"))
        .otherwise(F.split(fields, ",", -1)).alias("fields"))


def field_ok(field: Column) -> Column:
    """True when a field has the ``<key>=<number><unit>`` shape."""
    return field.rlike(FIELD_PATTERN)


# A valid field is a two-character key, '=', the number and one unit character, so its
# parts sit at fixed places.
def field_key(field: Column) -> Column:
    return F.substring(field, 1, 2)


def field_value(field: Column) -> Column:
    return F.substring(field, F.lit(4), F.length(field) - 4).cast("double")


def field_unit(field: Column) -> Column:
    return F.substring(field, -1, 1)
