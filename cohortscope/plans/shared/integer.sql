-- The value of the column `text` if it is a 64-bit integer numeral.
CASE WHEN regexp_full_match(text, ' *[+-]?[0-9]+ *') THEN TRY_CAST(text AS BIGINT) END
