(WITH audited AS (
    SELECT * REPLACE (if(isnan(o_totalprice), NULL, o_totalprice) AS o_totalprice),
        [o_orderkey] AS key
    FROM orders
) SELECT 'orders' AS table_name, 'o_orderkey' AS key_columns, * FROM $key_counts)
UNION ALL (WITH audited AS (
    SELECT * REPLACE (
            if(isnan(l_quantity), NULL, l_quantity) AS l_quantity,
            if(isnan(l_extendedprice), NULL, l_extendedprice) AS l_extendedprice,
            if(isnan(l_discount), NULL, l_discount) AS l_discount,
            if(isnan(l_tax), NULL, l_tax) AS l_tax),
        [l_orderkey, l_linenumber] AS key
    FROM lineitem
) SELECT 'lineitem', 'l_orderkey,l_linenumber', * FROM $key_counts)
UNION ALL (WITH audited AS (
    SELECT * REPLACE (if(isnan(value), NULL, value) AS value), [event_id] AS key FROM events
) SELECT 'events', 'event_id', * FROM $key_counts)
UNION ALL (WITH audited AS (
    SELECT *, [text] AS key FROM documents
) SELECT 'documents', 'text', * FROM $key_counts)
