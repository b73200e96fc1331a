"""Test JSON parsing against Python's strict parser. The malformed payloads are synthetic."""

import json
import random
from collections import Counter

import pytest

from searchtrail.models.staging import stage_clicks
from searchtrail.quality.profiles import json_member_profile
from tests.helpers import at, create_raw_tables

NAMES = ["c_author", "c_product", "x", 'q":"']
VALUES = [
    "Ann",
    "",
    "a,b:{}",
    'say "hi"',
    "é\\",
    "c_author",
    1.5,
    True,
    None,
    ["x"],
    {"k": "v"},
]
TYPES = {
    str: "string",
    bool: "boolean",
    list: "array",
    dict: "object",
    type(None): "null",
}


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng, payloads = random.Random(5), []
    for _ in range(3000):
        names = rng.sample(NAMES, rng.randrange(4))
        values = rng.choice([VALUES, VALUES[:3]])
        text = json.dumps(
            {name: rng.choice(values) for name in names},
            separators=rng.choice([(",", ":"), (",", ":"), (", ", " : ")]),
        )
        if rng.random() < 0.6:
            position = rng.randrange(len(text) + 1)
            inserted_char = rng.choice(["", *'"\\,:{}] \t'])
            text = text[:position] + inserted_char + text[position + rng.randrange(2) :]
        payloads.append(text)
    return payloads


@pytest.fixture(scope="module")
def raw(spark, texts):
    clicks = [
        {"click_id": text, "datetime": at(), "custom_datas": text} for text in texts
    ]
    return create_raw_tables(spark, clicks=clicks)


def members(text: str) -> dict | None:
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_staged_members_match_python_parser(raw):
    for text, actual in (
        stage_clicks(raw.clicks).select("click_id", "c_author").collect()
    ):
        value = (members(text) or {}).get("c_author")
        assert actual == (value if isinstance(value, str) else ""), text


def test_member_profile_matches_python_parser(spark, raw, texts):
    expected = Counter()
    for parsed in map(members, texts):
        if parsed:
            expected.update(
                (name, TYPES.get(type(parsed[name]), "number")) for name in parsed
            )
        else:
            expected[None, "no_object" if parsed is None else "no_members"] += 1
    profile = (
        json_member_profile(spark, raw).filter("column_name = 'custom_datas'").collect()
    )
    assert {
        (row.member_name, row.value_type): row.row_count for row in profile
    } == expected
