SELECT row_pos, id,
    coalesce(array_to_string(list_where(range(1, 6), broken), ','), '') AS broken_rules,
    if(list_bool_or(broken), 'quarantine', 'plausible') AS destination
FROM $records
