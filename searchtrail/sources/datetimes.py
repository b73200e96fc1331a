"""Datetime format detection and parsing for CSV cells."""

import re
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, regexp_replace

from searchtrail.functions.columns import sql_text

# Prefix patterns for datetime detection; the rest of the cell is ignored.
DATE_SHAPES = (
    r"\d{4}-\d{2}-\d{2}",
    r"\d{2}/\d{2}/\d{4}",
    r"\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}",
)

# Supported date formats, each mapped to the regex that a value must match.
_DATE_FORMAT_PATTERNS = {
    "yyyy-MM-dd": r"(?!0000)\d{4}-\d{2}-\d{2}",
    "yyyy/MM/dd": r"(?!0000)\d{4}/\d{2}/\d{2}",
    "MM/dd/yyyy": r"\d{2}/\d{2}/(?!0000)\d{4}",
    "dd/MM/yyyy": r"\d{2}/\d{2}/(?!0000)\d{4}",
}
_DATE_PARTS = ("yyyy", "MM", "dd")
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_FRACTION = r"\.\d+"
_ZONE = r"(?:Z|[+-]\d{2}:\d{2})"
_ANY_TIME = f"(?:([ T])({_TIME})({_FRACTION})?({_ZONE})?)?"
_UP_TO_MILLISECONDS = r"\A.{10}(.{9}(?:\.\d{1,3})?)"


@dataclass(frozen=True)
class DatetimeFormat:
    """The date and time formats accepted for a column."""

    date_orders: tuple[str, ...]
    """Date formats to try in order; the first that yields a valid date is used."""
    time_pattern: str
    """Regex that the text after the date must match."""

    @property
    def allows_zone(self) -> bool:
        return _ZONE in self.time_pattern

    def parse(self, cell_sql: str) -> str:
        """Return SQL that parses a cell as wall-clock time, truncated to milliseconds.

        No time zone conversion is applied. Cells that don't match the format become null.
        """
        time_sql = f"regexp_extract({cell_sql}, {sql_text(_UP_TO_MILLISECONDS)})"
        parse_exprs = []
        for date_format in self.date_orders:
            pattern_sql = sql_text(
                rf"\A{_DATE_FORMAT_PATTERNS[date_format]}{self.time_pattern}\z"
            )
            date_sql = " || '-' || ".join(
                f"substr({cell_sql}, {date_format.index(part) + 1}, {len(part)})"
                for part in _DATE_PARTS
            )
            timestamp_sql = f"try_cast({date_sql} || {time_sql} AS TIMESTAMP_NTZ)"
            parse_exprs.append(
                f"IF({cell_sql} RLIKE {pattern_sql}, {timestamp_sql}, NULL)"
            )
        return f"coalesce({', '.join(parse_exprs)})"


ANY_FORMAT = DatetimeFormat(tuple(_DATE_FORMAT_PATTERNS), _ANY_TIME)
EXPORT_FORMAT = DatetimeFormat(("yyyy-MM-dd",), f" {_TIME}(?:{_FRACTION})?")


def infer_datetime_format(example: str) -> DatetimeFormat:
    """Infer the format of ``example``, or return ``ANY_FORMAT`` if it is not a valid datetime."""
    for date_format, date_pattern in _DATE_FORMAT_PATTERNS.items():
        match = re.fullmatch(date_pattern + _ANY_TIME, example, re.ASCII)
        if match and _is_valid_date(example, date_format):
            separator, time, fraction, zone = match.groups()
            parts = (
                (time, f"{separator}{_TIME}"),
                (fraction, _FRACTION),
                (zone, _ZONE),
            )
            return DatetimeFormat(
                (date_format,),
                "".join(pattern for present, pattern in parts if present),
            )
    return ANY_FORMAT


def _is_valid_date(text: str, date_format: str) -> bool:
    components = [
        int(text[date_format.index(part) :][: len(part)]) for part in _DATE_PARTS
    ]
    try:
        datetime(*components)
    except ValueError:
        return False
    return True


def extract_zone_offset(cell: Column) -> Column:
    """Extract the zone offset, normalising UTC to ``Z``. Return an empty string if there is none."""
    return regexp_replace(regexp_extract(cell, rf"{_ZONE}\z", 0), "[+-]00:00", "Z")
