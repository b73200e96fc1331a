"""Build a single model together with its upstream dependencies.

Each function returns the model's DataFrame. Staging models are registered as lazily evaluated
views. Other models are materialized in the target warehouse, where their declared checks are run.
"""

from pyspark.sql import DataFrame, SparkSession

from searchtrail.plans.project import Project
from searchtrail.plans.refresh import RefreshOptions, refresh
from searchtrail.plans.registry import STANDALONE_MODELS
from searchtrail.sources.raw import Source
from searchtrail.storage.warehouse import Target


def build_model(
    spark: SparkSession, source: Source, name: str, target: Target = None
) -> DataFrame:
    """Build, store and check the named model, and return its DataFrame."""
    project = Project(spark, source, target, STANDALONE_MODELS)
    refresh(project, [name], RefreshOptions(build_parents=True)).raise_on_failure()
    return project.read(name)


def stg_searches(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Create the view of searches with an ID and timestamp, plus address and product from JSON."""
    return Project(spark, source, target).build("stg_searches")


def stg_clicks(spark: SparkSession, source: Source, target: Target = None) -> DataFrame:
    """Create the view of clicks with an ID and timestamp. Four parsed fields replace the JSON."""
    return Project(spark, source, target).build("stg_clicks")


def stg_custom_events(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Create the view of custom events with an ID and timestamp, plus impressions and query."""
    return Project(spark, source, target).build("stg_custom_events")


def stg_keywords(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Create the view of all keyword rows, projected to the declared schema."""
    return Project(spark, source, target).build("stg_keywords")


def stg_groups(spark: SparkSession, source: Source, target: Target = None) -> DataFrame:
    """Create the view of all user group rows, projected to the declared schema."""
    return Project(spark, source, target).build("stg_groups")


def int_search_sessions(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Build search sessions with one row per staged search, keyword and user group."""
    return build_model(spark, source, "int_search_sessions", target)


def int_user_profiles(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Build user profiles with name, country, device count and search totals."""
    return build_model(spark, source, "int_user_profiles", target)


def int_all_events_union(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Union staged events, adding a per-visit sequence number and time since the previous event."""
    return build_model(spark, source, "int_all_events_union", target)


def mart_all_events(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Build the visit timeline, stored sorted by visit and sequence number."""
    return build_model(spark, source, "mart_all_events", target)


def mart_search_activity(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Build the fact table with one row per search, keyword, user group and click."""
    return build_model(spark, source, "mart_search_activity", target)


def mart_user_engagement(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Build per-user search and click counts with first and last activity times."""
    return build_model(spark, source, "mart_user_engagement", target)


def mart_daily_traffic(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Build exact daily counts of users, searches, clicks and visitors who clicked."""
    return build_model(spark, source, "mart_daily_traffic", target)


def mart_keywords_summary(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Build per-keyword usage counts with first and last usage times."""
    return build_model(spark, source, "mart_keywords_summary", target)
