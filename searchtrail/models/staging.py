"""Staging views: raw rows with an id and a timestamp, plus selected JSON fields as columns."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from searchtrail.functions.json_text import json_string_sql, parse_json_if_needed_sql
from searchtrail.schemas import EVENT_IDS, RAW_SCHEMAS


@dataclass(frozen=True)
class StagingModel:
    """Staging definition for a raw table, usable as a SQL view or a DataFrame transformation."""

    table: str
    members: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    """Output column -> (JSON column, JSON key)."""
    dropped: tuple[str, ...] = ()

    def __call__(self, raw: DataFrame) -> DataFrame:
        parsed = raw.filter(self._condition()).selectExpr("*", *self._parsed())
        return parsed.selectExpr(*self._columns())

    def sql(self, relation: str) -> str:
        """Return the view's query over ``relation``, a table name or a parenthesized subquery."""
        inner_select = ", ".join(["*", *self._parsed()])
        return (
            f"SELECT {', '.join(self._columns())} "
            f"FROM (SELECT {inner_select} FROM {relation} WHERE {self._condition()})"
        )

    def _condition(self) -> str:
        if self.table not in EVENT_IDS:
            return "true"
        return f"{EVENT_IDS[self.table]} IS NOT NULL AND datetime IS NOT NULL"

    def _parsed(self) -> list[str]:
        """Return expressions for a separate projection, so each JSON column is parsed only once."""
        json_cols = dict.fromkeys(json_col for json_col, _ in self.members.values())
        return [
            f"{parse_json_if_needed_sql(json_col)} AS _parsed_{json_col}"
            for json_col in json_cols
        ]

    def _columns(self) -> list[str]:
        raw_cols = [
            name for name in RAW_SCHEMAS[self.table].names if name not in self.dropped
        ]
        return raw_cols + [
            f"{json_string_sql(json_col, f'_parsed_{json_col}', json_key)} AS {name}"
            for name, (json_col, json_key) in self.members.items()
        ]


stage_searches = StagingModel(
    "searches",
    members={
        "c_ipaddress": ("search_custom_data", "c_ipaddress"),
        "c_product_json": ("custom_datas", "c_product"),
    },
)
stage_clicks = StagingModel(
    "clicks",
    members={
        json_key: ("custom_datas", json_key)
        for json_key in ("c_author", "c_product", "c_jsuiversion", "c_customvalue")
    },
    dropped=("custom_datas", "click_custom_data"),
)
stage_custom_events = StagingModel(
    "custom_events",
    members={
        "c_impressions": ("custom_datas", "c_impressions"),
        "c_query": ("custom_event_custom_data", "c_query"),
    },
)
stage_keywords = StagingModel("keywords")
stage_groups = StagingModel("groups")
