"""A small synthetic dataset of edge cases.

Includes null or empty values in any column, duplicate rows and IDs, orphaned foreign keys and tied
timestamps. Visits, users, visitors, search IDs, documents and keywords are skewed: each has one hot
key that accounts for about a third of the rows.
"""

import random
from datetime import datetime, timedelta

from tests.helpers import at

# Includes a local time that doesn't exist in time zones where DST starts that night.
_ANCHORS = [at(days=day, hours=9) for day in (0, 1, 7, 8, 16, 37)] + [
    at(days=6, hours=2, minutes=29),
    at(days=13, hours=23, minutes=59, seconds=30),
]
_OFFSETS_MS = [
    0,
    0,
    1,
    999,
    29_999,
    30_000,
    60_000,
    300_000,
    300_001,
    1_800_000,
    1_800_001,
]
_WORDS = [
    "vpn",
    "VPN ",
    "vnp",
    "vp",
    "vpna",
    "login",
    "lögin",
    "login\t",
    "🔍",
    "ｖpn",
    "",
    " ",
    "a",
]
_JSON = [
    '{"c_product": "x", "c_author": "a\\u00e9\\n", "c_ipaddress": " 1 ", "c_query": ""}',
    '{"c_product": 5, "c_author": null, "c_impressions": ["a"], "c_query": {"c_query": "x"}}',
    '{"C_PRODUCT": "x", "a/b~.c": true, "": 1.5}',
    '{"c_product": "x"} trailing',
    '{"c_product": "x"}, {"c_product": "y"}',
    "{'c_product': 'x'}",
    '{"c_product": "cut',
    '[{"c_product": "x"}]',
    '"c_product"',
    " {} ",
    "null",
    "",
]


def generate_edge_case_tables(seed: int = 1, size: int = 200) -> dict[str, list[dict]]:
    """Generate rows for all five raw tables, with about ``size`` searches."""
    rng = random.Random(seed)

    def choice_or_null(*values):
        return None if rng.random() < 0.06 else rng.choice(values)

    def make_key(prefix: str, cardinality: int, hot_key_rate: float = 0.33):
        if rng.random() < hot_key_rate:
            return f"{prefix}-hot"
        return choice_or_null(
            *[f"{prefix}-{rng.randrange(cardinality)}"] * 20, "", f"{prefix.upper()}-1"
        )

    def make_timestamp() -> datetime | None:
        offsets = [*_OFFSETS_MS, rng.randrange(90_000), rng.randrange(9_000_000)]
        offset = rng.choice(offsets)
        return choice_or_null(rng.choice(_ANCHORS) + timedelta(milliseconds=offset))

    def make_common_fields() -> dict:
        visit_id = make_key("visit", size // 30)
        user_id = make_key("person", size // 8)
        return {
            "datetime": make_timestamp(),
            "visit_id": visit_id,
            "user_id": user_id,
            "visitor_id": choice_or_null(
                *[f"device-of-{user_id}"] * 8, make_key("device", size // 8), ""
            ),
            "username": choice_or_null("Ann", "ann", "", None),
            "country": choice_or_null("NA", "DE", ""),
            "device_category": choice_or_null("Phone", "Desktop"),
            "origin_level1": choice_or_null("Portal", "portal"),
            "query_pipeline": choice_or_null("default", "docs"),
            "mobile": choice_or_null("t", "f", "T", ""),
            "custom_datas": choice_or_null(*_JSON),
        }

    def make_search() -> dict:
        row = make_common_fields()
        assigned_variant = "ABC"[sum(str(row["visitor_id"]).encode()) % 3]
        return row | {
            "id": make_key("search", size // 2, hot_key_rate=0.2),
            "query_expression": choice_or_null(
                *_WORDS, *[f"query {rng.randrange(size // 4)}"] * 12
            ),
            "number_of_results": choice_or_null(0, 0, 3, 250, -1),
            "response_time_ms": choice_or_null(-1, 0, 1000, 1001, rng.randrange(3000)),
            "with_clicks": choice_or_null("t", "t", "f", "T", "t ", ""),
            "split_test_run_name": choice_or_null("ranker", "layout", ""),
            "split_test_run_version": choice_or_null(*[assigned_variant] * 30, "A"),
            "search_custom_data": choice_or_null(*_JSON),
        }

    def make_click() -> dict:
        return make_common_fields() | {
            "click_id": make_key("click", size, hot_key_rate=0.2),
            "search_id": make_key("search", size // 5, hot_key_rate=0.2),
            "document_url": make_key("document", size // 12),
            "document_title": choice_or_null("Guide", "guide", "", None),
            "source_name": choice_or_null(
                "Confluence", "Confluence Wiki", "confluence", " Confluence", ""
            ),
            "click_rank": choice_or_null(0, 1, 1, 2, 3, 12),
            "click_custom_data": choice_or_null(*_JSON),
        }

    def make_custom_event() -> dict:
        return make_common_fields() | {
            "custom_event_id": make_key("event", size, hot_key_rate=0.2),
            "last_search_id": make_key("search", size),
            "event_type": choice_or_null(
                "pageView", "pageView", "download", "caseCreation", ""
            ),
            "event_value": choice_or_null("form", "", None),
            "custom_event_custom_data": choice_or_null(*_JSON),
        }

    def make_keyword() -> dict:
        word = choice_or_null(
            *_WORDS, *["vpn"] * 8, *[f"vp{rng.randrange(size // 6)}"] * 6
        )
        return {
            "search_id": make_key("search", size // 2, 0.15),
            "keyword": word,
            "datetime": make_timestamp(),
        }

    def make_group() -> dict:
        name = choice_or_null("Staff", "staff", "Guests", "")
        search_id = make_key("search", size // 2, 0.01)
        return {
            "search_id": search_id,
            "group_name": name,
            "datetime": make_timestamp(),
        }

    def make_rows_with_duplicates(row_factory, count: int) -> list[dict]:
        rows = [row_factory() for _ in range(count)]
        return rows + rng.choices(rows, k=count // 10)

    return {
        "searches": make_rows_with_duplicates(make_search, size),
        "clicks": make_rows_with_duplicates(make_click, size // 2),
        "keywords": make_rows_with_duplicates(make_keyword, size),
        "groups": make_rows_with_duplicates(make_group, size // 2),
        "custom_events": make_rows_with_duplicates(make_custom_event, size // 3),
    }
