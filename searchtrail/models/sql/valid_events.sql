SELECT * FROM {{raw_events}} WHERE event_id IS NOT NULL AND datetime IS NOT NULL
