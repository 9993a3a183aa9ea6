-- The unquoted fields of the column `line`; null if it is malformed.
CASE WHEN regexp_full_match(line || ',', '(("([^"\r\n]|"")*"|[^",\r\n]*),)+') THEN [
    CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
    FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
] END
