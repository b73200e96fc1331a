"""Tests for the data dictionary and catalog column descriptions."""

from searchtrail.definitions import load_sql_definition
from searchtrail.plans.documentation import model_documentation
from searchtrail.plans.registry import MODELS
from tests.helpers import sql_relation


def test_every_column_has_description_and_statistics(spark, odd_data, warehouse):
    rows = model_documentation(spark, odd_data, warehouse).collect()
    expected = {}
    for model in MODELS:
        relation = sql_relation(odd_data, load_sql_definition(model))
        for column, values in zip(
            relation.columns, zip(*relation.fetchall()), strict=True
        ):
            expected[model, column] = (len(values), values.count(None))
    assert {row[:2]: (row.row_count, row.null_rows) for row in rows} == expected
    assert all(row.description for row in rows)

    click_id_row = next(row for row in rows if row[:2] == ("stg_clicks", "click_id"))
    assert (click_id_row.checks, click_id_row.built_from) == (
        "not_null, unique",
        "raw.clicks",
    )
    catalog_columns = spark.catalog.listColumns("test_marts.mart_daily_traffic")
    assert {column.name: column.description for column in catalog_columns} == {
        row.column_name: row.description
        for row in rows
        if row.model == "mart_daily_traffic"
    }
