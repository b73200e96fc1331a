"""Registry of the 13 models with their layers, dependencies and data quality checks."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from searchtrail.models import intermediate, marts, staging, timeline
from searchtrail.quality.checks import AcceptedValues, Check, NotNull, Unique


@dataclass(frozen=True)
class Model:
    """Definition of a table or view in the warehouse."""

    name: str
    layer: str
    description: str
    build: Callable[..., DataFrame]
    """Takes the parent DataFrames, in order. A staging model takes its raw table."""
    parents: tuple[str, ...] = ()
    checks: tuple[Check, ...] = ()

    @property
    def materialization(self) -> str:
        return "view" if isinstance(self.build, staging.StagingModel) else "table"


Models = Mapping[str, Model]
"""Models keyed by name, in topological order (parents first)."""

_MODELS = (
    Model(
        "stg_searches",
        "staging",
        "Searches with an id and a time, plus address and product from their JSON.",
        staging.stage_searches,
        checks=(NotNull("id"),),
    ),
    Model(
        "stg_clicks",
        "staging",
        "Clicks with an id and a time, with four JSON members in place of the JSON.",
        staging.stage_clicks,
        checks=(NotNull("click_id"), Unique("click_id"), NotNull("search_id")),
    ),
    Model(
        "stg_custom_events",
        "staging",
        "Other site actions with an id and a time, plus impressions and query from their JSON.",
        staging.stage_custom_events,
        checks=(NotNull("custom_event_id"), Unique("custom_event_id")),
    ),
    Model(
        "stg_keywords",
        "staging",
        "The words of each search, as typed.",
        staging.stage_keywords,
        checks=(NotNull("search_id"), NotNull("keyword")),
    ),
    Model(
        "stg_groups",
        "staging",
        "The user groups of the person behind each search.",
        staging.stage_groups,
    ),
    Model(
        "int_search_sessions",
        "intermediate",
        "Each search once per keyword and user group.",
        intermediate.search_sessions,
        parents=("stg_searches", "stg_keywords", "stg_groups"),
    ),
    Model(
        "int_user_profiles",
        "intermediate",
        "Name, country, devices and search totals per user.",
        intermediate.user_profiles,
        parents=("stg_searches",),
    ),
    Model(
        "int_all_events_union",
        "intermediate",
        "All events of each visit, numbered, with the gap to the event before.",
        timeline.visit_timeline,
        parents=("stg_searches", "stg_clicks", "stg_custom_events"),
    ),
    Model(
        "mart_keywords_summary",
        "marts",
        "How often each keyword was used, and when first and last.",
        marts.keywords_summary,
        parents=("stg_keywords",),
        checks=(NotNull("keyword"),),
    ),
    Model(
        "mart_search_activity",
        "marts",
        "Each search once per keyword, user group and click.",
        marts.search_activity,
        parents=("int_search_sessions", "stg_clicks", "int_user_profiles"),
        checks=(NotNull("search_id"), NotNull("user_id")),
    ),
    Model(
        "mart_all_events",
        "marts",
        "The visit timeline, stored by visit and sequence.",
        timeline.in_visit_order,
        parents=("int_all_events_union",),
        checks=(
            NotNull("visit_id"),
            NotNull("event_id"),
            AcceptedValues("event_type", tuple(timeline.EVENT_TYPES.values())),
        ),
    ),
    Model(
        "mart_user_engagement",
        "marts",
        "Searches, clicks and first and last activity per user.",
        lambda activity: marts.user_engagement(marts.collapse_fan_out(activity)),
        parents=("mart_search_activity",),
        checks=(NotNull("user_id"), Unique("user_id")),
    ),
    Model(
        "mart_daily_traffic",
        "marts",
        "Users, searches, clicks and clicking visitors per day.",
        lambda activity: marts.daily_traffic(marts.collapse_fan_out(activity)),
        parents=("mart_search_activity",),
        checks=(NotNull("date"),),
    ),
)
MODELS: Models = {model.name: model for model in _MODELS}


def _make_standalone_model(
    name: str, summarize: Callable[[DataFrame], DataFrame]
) -> Model:
    return replace(
        MODELS[name],
        build=lambda searches, clicks: summarize(
            marts.build_narrow_activity(searches, clicks)
        ),
        parents=("stg_searches", "stg_clicks"),
    )


# Registry for single-model builds, where the two activity summaries bypass the large fact table.
STANDALONE_MODELS: Models = {
    **MODELS,
    "mart_user_engagement": _make_standalone_model(
        "mart_user_engagement", marts.user_engagement
    ),
    "mart_daily_traffic": _make_standalone_model(
        "mart_daily_traffic", marts.daily_traffic
    ),
}


def select_models(models: Models, selection: Iterable[str] | None) -> set[str]:
    """Resolve model and layer names to a set of model names. None selects all models."""
    if selection is None:
        return set(models)
    selected = set()
    for selector in selection:
        matches = {
            model.name
            for model in models.values()
            if selector in (model.name, model.layer)
        }
        if not matches:
            raise ValueError(f"'{selector}' is neither a model nor a layer.")
        selected |= matches
    return selected


def with_ancestors(models: Models, names: Iterable[str]) -> set[str]:
    """Return the given model names plus all their upstream dependencies."""
    required = set(names)
    for model in reversed(list(models.values())):
        if model.name in required:
            required.update(model.parents)
    return required
