"""Strict parsing of JSON objects stored in string columns.

The helpers return SQL strings because the staging views that use them are stored in the catalog.
``get_json_object`` and ``from_json`` are too lenient: they accept single quotes and coerce numbers
to strings.
"""

from searchtrail.functions.columns import sql_text

_END_SENTINEL = "searchtrail:end-of-text"

# Match a compact object of strings without escapes, which covers nearly all exported objects.
_PLAIN_STRING = r'"[^"\\\x00-\x1f]*+"'
_PLAIN_MEMBER = f"{_PLAIN_STRING}:{_PLAIN_STRING}"
_PLAIN_OBJECT = rf"\A\{{(?:{_PLAIN_MEMBER}(?:,{_PLAIN_MEMBER})*+)?\}}\z"

_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_UP_TO_STRING_VALUE = rf'\G((?:[^"]++|{_STRING}\s*+:)*+){_STRING}'


def json_shape_sql(column: str) -> str:
    """Build SQL that empties JSON string values, preserving keys, types and syntax errors."""
    return f"""regexp_replace({column}, {sql_text(_UP_TO_STRING_VALUE)}, '$1""')"""


def parse_json_sql(column: str) -> str:
    """Build SQL that parses a string column once, for use by ``json_members_sql``.

    Spark's parser ignores anything after the first value. Parsing the input as the first element
    of an array, with a sentinel as the second, detects such trailing content.
    """
    return f"""try_parse_json(concat('[', {column}, ',"{_END_SENTINEL}"]'))"""


def _is_fully_parsed_sql(parsed_expr: str) -> str:
    return f"try_variant_get({parsed_expr}, '$[1]', 'string') = '{_END_SENTINEL}'"


def parse_json_if_needed_sql(column: str) -> str:
    """Wrap ``parse_json_sql`` for ``json_string_sql``, yielding null if no parsing is needed."""
    parsed_expr = f"coalesce({parse_json_sql(column)}, parse_json('[]'))"
    return (
        f"CASE WHEN {column} NOT RLIKE {sql_text(_PLAIN_OBJECT)} THEN {parsed_expr} END"
    )


def json_string_sql(column: str, parsed_expr: str, key: str) -> str:
    """Build SQL to extract a top-level string: null for null input, '' if there is no such string.

    For plain objects, substring extraction is several times faster than parsing.
    """
    path = f"""'$[0]["{key}"]'"""
    is_string = f"schema_of_variant(try_variant_get({parsed_expr}, {path})) = 'STRING'"
    substring_expr = (
        f"""substring_index(split_part({column}, '"{key}":"', 2), '"', 1)"""
    )
    return (
        f"CASE WHEN {parsed_expr} IS NULL THEN {substring_expr} "
        f"WHEN {_is_fully_parsed_sql(parsed_expr)} AND {is_string} "
        f"THEN try_variant_get({parsed_expr}, {path}, 'string') ELSE '' END"
    )


def json_members_sql(parsed_expr: str) -> str:
    """Build SQL for the top-level members as a variant map; null unless the input is an object."""
    members = f"try_variant_get({parsed_expr}, '$[0]', 'map<string, variant>')"
    return f"CASE WHEN {_is_fully_parsed_sql(parsed_expr)} THEN {members} END"


def json_type_sql(variant_expr: str) -> str:
    """Build SQL that returns the JSON type name of a variant."""
    return (
        f"CASE substring_index(schema_of_variant({variant_expr}), '<', 1) "
        "WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN 'null' "
        "WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END"
    )
