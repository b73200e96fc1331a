"""Data dictionary for the models. Descriptions apply to all models unless overridden below."""

_COLUMN_DESCRIPTIONS = {
    # Timestamp, visit and user.
    "datetime": "Wall-clock time of the event, or of the search that the row belongs to.",
    "visit_id": "One stay on the site.",
    "visitor_id": "One device.",
    "user_id": "The login; null or empty for anonymous traffic.",
    "username": "The user's display name.",
    "user_name": "The user's display name.",
    "anonymous": "t if nobody was logged in, else f.",
    "is_internal": "t for the site's own staff, else f.",
    "group_name": "A user group of the person searching.",
    # Device and location.
    "user_agent": "How the browser announced itself.",
    "browser": "Browser name.",
    "browser_with_version": "Browser name and major version.",
    "operating_system_with_version": "Operating system and its version.",
    "device_category": "Desktop, phone and the like.",
    "mobile": "t on a mobile device, else f.",
    "country": "Two-letter country code.",
    "region": "State or province.",
    "city": "City that the request came from.",
    "language": "Language of the user's interface.",
    # Event origin and split tests.
    "origin_context": "The application that hosted the search box.",
    "origin_level1": "Site.",
    "origin_level2": "Tab within the site.",
    "origin_level3": "Referring address.",
    "search_origin_level1": "Site, as logged with the search.",
    "search_origin_level2": "Tab, as logged with the search.",
    "click_origin_level1": "Site, as logged with the click.",
    "click_origin_level2": "Tab, as logged with the click.",
    "custom_event_origin_level1": "Site, as logged with the event.",
    "custom_event_origin_level2": "Tab, as logged with the event.",
    "split_test_run_name": "The split test that was running, if any.",
    "split_test_run_version": "The version of that test which the visitor saw.",
    # Searches.
    "id": "Meant to identify the search; exports can repeat it.",
    "search_id": "The id of the search that the row belongs to.",
    "batch_id": "Ties together searches that were sent at once.",
    "query_expression": "The query as typed; null or empty when a page merely loaded.",
    "advanced_query_expression": "The filter that came with the query.",
    "keyword": "One word of the query, as typed.",
    "action_cause": "What set the search off.",
    "cause_v2": "What set the event off, in the newer vocabulary.",
    "query_pipeline": "The ranking route that served the search.",
    "number_of_results": "How many documents matched.",
    "response_time_ms": "Milliseconds until the answer; negative if unknown.",
    "search_is_contextual": "t if the page supplied the query, else f.",
    "with_results": "t if anything matched, else f.",
    "with_clicks": "t if the search is flagged as clicked; the click log can disagree.",
    # Clicks.
    "click_id": "Meant to identify the click; exports can repeat it.",
    "click_rank": "Place of the document in the result list, from 1.",
    "click_cause": "How the document was opened.",
    "ranking_modifier": "The rule that promoted the document, if any.",
    "document_url": "Address of the clicked document.",
    "document_title": "Title of the clicked document at that time.",
    "document_author": "Author of the clicked document.",
    "document_category": "Kind of the clicked document.",
    "system_uri_hash": "The index's own key for the document.",
    "source_name": "The content source that holds the document.",
    "collection_name": "The index collection that holds the document.",
    # Custom events.
    "custom_event_id": "Meant to identify the event; exports can repeat it.",
    "last_search_id": "The search that the site logged as preceding the event.",
    "event_value": "Detail to the kind of action; often null.",
    # Custom data.
    "custom_datas": "JSON object of site-defined values.",
    "search_custom_data": "JSON object of values logged with the search.",
    "custom_event_custom_data": "JSON object of values logged with the event.",
    "c_author": "Author named in the custom data.",
    "c_browser_time": "Milliseconds that the browser spent on the page.",
    "c_card_type": "Kind of card that was shown.",
    "c_customvalue": "Free value from the custom data.",
    "c_facetvalue": "The facet value that was selected.",
    "c_impressions": "The results that were shown, from the custom data.",
    "c_ipaddress": "Client address from the custom data.",
    "c_jsuiversion": "Version of the search interface.",
    "c_loading_time": "Milliseconds that the page took to load.",
    "c_pageaudience": "Whom the page is meant for.",
    "c_pagelanguage": "Language of the page.",
    "c_product": "The product that the page is about.",
    "c_product_json": "The product named in the custom data.",
    "c_query": "The query named in the custom data.",
    "c_workgroup": "The team that the event concerns.",
    # Visit timeline.
    "sequence_number": "Place of the event in its visit, from 1.",
    "event_type": "search, click or custom_event.",
    "event_id": "The id of the search, click or custom event.",
    "event_details": "The query, the clicked document, or the action and its value.",
    "time_diff_ms": "Milliseconds since the visit's previous event; 0 for the first.",
    # Aggregates.
    "date": "Date of the searches; their clicks count here whenever they came.",
    "daily_active_users": "Distinct users who searched.",
    "total_searches": "Distinct search ids.",
    "total_clicks": "Distinct click ids of these searches.",
    "unique_visitors": "Distinct devices that clicked.",
    "total_results_shown": "Sum of the searches' numbers of results.",
    "first_activity": "Time of the user's first search.",
    "last_activity": "Time of the user's last search.",
    "total_occurrences": "Uses of the keyword, repeats included.",
    "first_seen": "Time of the keyword's first use.",
    "last_seen": "Time of the keyword's last use.",
}

_MODEL_COLUMN_DESCRIPTIONS = {
    "stg_custom_events": {
        "event_type": "Kind of action, such as pageView or download."
    },
    "int_user_profiles": {
        "unique_visitors": "Distinct devices that the user searched from.",
        "total_searches": "Search rows, repeats included.",
    },
    "mart_search_activity": {
        "visitor_id": "The device that clicked; null without a click."
    },
}


def get_column_descriptions(model: str) -> dict[str, str]:
    """Return all column descriptions, with the overrides for ``model`` applied."""
    return _COLUMN_DESCRIPTIONS | _MODEL_COLUMN_DESCRIPTIONS.get(model, {})
