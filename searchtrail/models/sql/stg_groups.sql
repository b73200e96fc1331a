SELECT search_id, group_name, datetime FROM search_groups
