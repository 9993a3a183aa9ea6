-- The value of the column `text` if it is a numeral.
CASE WHEN regexp_full_match(text, $numeral) AND isfinite(TRY_CAST(text AS DOUBLE))
     THEN TRY_CAST(text AS DOUBLE) END
