SELECT event_type, event_id FROM {{valid_events}} GROUP BY ALL
