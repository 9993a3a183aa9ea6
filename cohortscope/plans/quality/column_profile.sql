SELECT position, column_name,
    ['bigint', 'bigint', 'int', 'bigint', 'double', 'bigint', 'bigint', 'int', 'int', 'double',
     'double', 'double', 'double', 'string', 'bigint', 'timestamp', 'string', 'double', 'string',
     'string', 'string'][position] AS data_type,
    non_null, missing
FROM $profile
