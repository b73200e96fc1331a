"""Declared schemas of the five raw tables."""

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Columns not listed here are strings, including the t/f flags.
_COLUMN_TYPES = {
    "datetime": TimestampNTZType(),
    "number_of_results": LongType(),
    "response_time_ms": LongType(),
    "click_rank": LongType(),
    "c_loading_time": LongType(),
    "c_browser_time": LongType(),
}


def _build_schema(column_names: str) -> StructType:
    return StructType(
        [
            StructField(name, _COLUMN_TYPES.get(name, StringType()))
            for name in column_names.split()
        ]
    )


# The column names of each export, in file order.
SEARCHES = _build_schema("""
    id datetime user_agent search_is_contextual is_internal action_cause
    operating_system_with_version country city batch_id language browser_with_version username
    number_of_results split_test_run_version anonymous browser response_time_ms
    search_custom_data search_origin_level1 search_origin_level2 with_results user_id
    origin_context origin_level3 cause_v2 query_pipeline device_category origin_level2
    origin_level1 region split_test_run_name advanced_query_expression custom_datas visitor_id
    query_expression with_clicks mobile visit_id c_jsuiversion c_product c_facetvalue
    """)
CLICKS = _build_schema("""
    click_id search_id datetime user_agent is_internal operating_system_with_version country
    city language browser_with_version username click_rank split_test_run_version anonymous
    document_author browser system_uri_hash document_url ranking_modifier document_category
    user_id origin_context origin_level3 cause_v2 query_pipeline device_category origin_level2
    origin_level1 source_name region split_test_run_name click_origin_level2 click_origin_level1
    custom_datas collection_name visitor_id click_custom_data mobile document_title visit_id
    click_cause
    """)
KEYWORDS = _build_schema("search_id keyword datetime")
GROUPS = _build_schema("search_id group_name datetime")
CUSTOM_EVENTS = _build_schema("""
    custom_event_id last_search_id datetime user_agent is_internal operating_system_with_version
    country city language browser_with_version user_name split_test_run_version anonymous
    browser user_id origin_context origin_level3 device_category origin_level2 origin_level1
    region split_test_run_name event_value custom_datas custom_event_custom_data event_type
    visitor_id custom_event_origin_level1 custom_event_origin_level2 mobile visit_id
    c_loading_time c_pagelanguage c_card_type c_browser_time c_pageaudience c_workgroup
    c_jsuiversion
    """)

RAW_SCHEMAS = {
    "searches": SEARCHES,
    "clicks": CLICKS,
    "keywords": KEYWORDS,
    "groups": GROUPS,
    "custom_events": CUSTOM_EVENTS,
}

# The name of each table in Parquet dataset folders and audit reports.
DATASET_NAMES = {
    "searches": "searches",
    "clicks": "search_clicks",
    "keywords": "search_keywords",
    "groups": "search_groups",
    "custom_events": "custom_events",
}

# The primary key column of each event table.
EVENT_IDS = {"searches": "id", "clicks": "click_id", "custom_events": "custom_event_id"}

# The foreign key from each child table to the searches table.
SEARCH_REFERENCES = {
    "clicks": "search_id",
    "keywords": "search_id",
    "groups": "search_id",
    "custom_events": "last_search_id",
}
