"""Click flags and clicked documents for searches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit

from searchtrail.operators.joins import lookup_join, deduplicated_skew_join
from searchtrail.operators.rows import filter_not_null
from searchtrail.operators.skew import SkewHint, is_small


def mark_clicked(df: DataFrame, clicks: DataFrame, heavy: SkewHint = None) -> DataFrame:
    """Add a ``clicked`` flag that is true if the row's ``search_id`` appears in ``clicks``.

    Clicks are deduplicated by search first, so the join never fans out ``df``.
    """
    clicked_ids = clicks.select("search_id").distinct().withColumn("clicked", lit(True))
    # Spark's size estimate assumes equal column widths, so it would broadcast millions of ids.
    joined = lookup_join(
        df, clicked_ids, "search_id", heavy=heavy, may_broadcast=is_small(clicks)
    )
    return joined.withColumn("clicked", isnotnull("clicked"))


def get_clicked_documents(searches: DataFrame, clicks: DataFrame) -> DataFrame:
    """Return distinct combinations of ``search_id``, ``query`` and clicked ``document_url``."""
    documents = filter_not_null(clicks, "document_url").select(
        "search_id", "document_url"
    )
    return deduplicated_skew_join(
        searches.select("search_id", "query"), documents, "search_id"
    ).distinct()
