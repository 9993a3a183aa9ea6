(WITH source AS (FROM customer) SELECT 'customer' AS table_name, * FROM $column_counts)
UNION ALL (WITH source AS (FROM orders) SELECT 'orders', * FROM $column_counts)
UNION ALL (WITH source AS (FROM lineitem) SELECT 'lineitem', * FROM $column_counts)
UNION ALL (WITH source AS (FROM events) SELECT 'events', * FROM $column_counts)
UNION ALL (WITH source AS (FROM documents) SELECT 'documents', * FROM $column_counts)
