"""Pure Python reference implementation of the CSV parsing and type inference rules."""

import re
from datetime import datetime

from searchtrail.sources.records import MISSING_TOKENS

_DATETIME_PATTERN = re.compile(
    r"(\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d/\d\d/\d{4})"
    r"(?:([ T])(\d\d):(\d\d):(\d\d)(\.\d+)?(Z|[+-]\d\d:\d\d)?)?",
    re.ASCII,
)


def parse_csv(text: str) -> list[list[str]]:
    """Parse CSV text into lists of unquoted fields, skipping blank lines."""
    records = []
    fields = [""]
    state = "start"
    is_blank = True
    for char in text + "\n":
        if state == "quoted":
            if char == '"':
                state = "after quote"
            else:
                fields[-1] += char
        elif char == "\n":
            records += [] if is_blank else [fields]
            fields, state, is_blank = [""], "start", True
            continue
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state != "plain":
            fields[-1] += '"' if state == "after quote" else ""
            state = "quoted"
        else:
            fields[-1] += char
            state = "plain"
        is_blank = False
    return records


def cells(record: list[str], num_columns: int) -> list[str | None]:
    padded = record + [""] * (num_columns - len(record))
    return [None if field in MISSING_TOKENS else field for field in padded]


def parse_datetime(text: str, date_format: str | None = None):
    """Return a cell's format, naive datetime and UTC offset, or None if it is invalid."""
    match = _DATETIME_PATTERN.fullmatch(text)
    if not match:
        return None
    date_part, separator, *time_parts, fraction, zone = match.groups()
    if not date_format:
        year_last_format = "%d/%m/%Y" if int(date_part[:2]) > 12 else "%m/%d/%Y"
        date_format = (
            year_last_format
            if date_part[2] == "/"
            else f"%Y{date_part[4]}%m{date_part[4]}%d"
        )
    try:
        hour, minute, second = (int(part or 0) for part in time_parts)
        millis = int((fraction or ".")[1:4].ljust(3, "0"))
        timestamp = datetime.strptime(date_part, date_format).replace(
            hour=hour, minute=minute, second=second, microsecond=1000 * millis
        )
    except ValueError:
        return None
    offset = "Z" if zone in ("+00:00", "-00:00") else zone
    return (date_format, separator, bool(fraction), bool(zone)), timestamp, offset


def count_date_matches(values: list[str]) -> int:
    patterns = (
        r"\d{4}-\d\d-\d\d",
        r"\d\d/\d\d/\d{4}",
        r"\d{4}/\d\d/\d\d \d\d:\d\d:\d\d",
    )
    return max(
        sum(bool(re.match(pattern, v, re.ASCII)) for v in values[:100])
        for pattern in patterns
    )


def parse_datetime_column(values: list[str]) -> dict[str, datetime | None]:
    """Map each value to its parsed datetime or None; return an empty dict for non-datetime columns."""
    if count_date_matches(values) * 5 <= len(values[:100]) * 4:
        return {}
    first = parse_datetime(values[0])
    parsed = {value: parse_datetime(value, first and first[0][0]) for value in values}
    matching = {
        v: r for v, r in parsed.items() if r and (not first or r[0] == first[0])
    }
    if len({result[2] for result in matching.values()}) > 1:
        return {}
    return {
        value: matching[value][1] if value in matching else None for value in values
    }


def is_bigint(text: str) -> bool:
    return bool(re.fullmatch(r"[+-]?[0-9]+", text)) and -(2**63) <= int(text) < 2**63


def infer_column_type(column: list[str | None]) -> str:
    values = [cell for cell in column if cell is not None]
    has_no_nulls = len(values) == len(column)
    if not column:
        return "string"
    if parse_datetime_column(values):
        return "timestamp_ntz"
    if all(re.fullmatch(r"[+-]?[0-9]+", value) for value in values):
        if not all(map(is_bigint, values)):
            return "string"
        return "bigint" if has_no_nulls else "double"
    if all(
        re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", v, re.ASCII)
        for v in values
    ):
        return "double"
    boolean_literals = {"True", "TRUE", "true", "False", "FALSE", "false"}
    return "boolean" if has_no_nulls and set(values) <= boolean_literals else "string"


def cast_column(column: list[str | None]) -> list:
    convert = {
        "timestamp_ntz": parse_datetime_column(
            [cell for cell in column if cell is not None]
        ).get,
        "bigint": int,
        "double": float,
        "boolean": lambda text: text.lower() == "true",
        "string": str,
    }[infer_column_type(column)]
    return [None if cell is None else convert(cell) for cell in column]


def parse_columns(text: str) -> list[tuple[str, list[str | None]]]:
    """Return (name, values) per column, or [] if the CSV is empty or any record has extra fields."""
    header, *records = parse_csv(text) or [[]]
    if any(len(record) > len(header) for record in records):
        return []
    rows = [cells(record, len(header)) for record in records]
    return [(name, [row[index] for row in rows]) for index, name in enumerate(header)]


def to_csv(column_names: list[str], rows: list[dict]) -> str:
    """Serialize ``rows`` as CSV, quoting every non-null value."""

    def format_field(value) -> str:
        if isinstance(value, datetime):
            value = value.isoformat(" ", "milliseconds")
        return "" if value is None else '"' + str(value).replace('"', '""') + '"'

    lines = [
        ",".join(format_field(row.get(name)) for name in column_names) for row in rows
    ]
    return "\n".join([",".join(column_names), *lines, ""])
