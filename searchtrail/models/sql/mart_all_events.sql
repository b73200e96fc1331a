SELECT * FROM {{int_all_events_union}}
