-- The plausibility checks on the relation `rows`.
SELECT unnest(range(1, 6))::INT AS position, unnest($rule_names) AS rule,
    unnest([count(*) FILTER (broken[1]), count(*) FILTER (broken[2]), count(*) FILTER (broken[3]),
            count(*) FILTER (broken[4]), count(*) FILTER (broken[5])]) AS violations
FROM (SELECT $broken AS broken FROM rows)
