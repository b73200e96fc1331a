"""Queries and keywords, normalized for comparison in reports."""

from pyspark.sql import DataFrame

from searchtrail.functions.text import is_non_empty, normalize_search_term
from searchtrail.operators.rows import filter_not_null


def extract_queries(searches: DataFrame) -> DataFrame:
    """Return searches with a non-empty normalized ``query``, renaming ``id`` to ``search_id``."""
    queries = searches.withColumn(
        "query", normalize_search_term("query_expression")
    ).filter(is_non_empty("query"))
    return queries.withColumnRenamed("id", "search_id")


def extract_words(keywords: DataFrame) -> DataFrame:
    """Return non-blank keyword rows, with the normalized keyword as ``word``."""
    return keywords.withColumn("word", normalize_search_term("keyword")).filter(
        is_non_empty("word")
    )


def get_distinct_search_words(keywords: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``search_id`` and ``word``."""
    return (
        extract_words(filter_not_null(keywords, "search_id"))
        .select("search_id", "word")
        .distinct()
    )
