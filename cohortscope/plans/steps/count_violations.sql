WITH rows AS (SELECT * FROM patient_records)
SELECT rule, violations FROM $violations
UNION ALL SELECT 'implausible', count(*) FROM rows WHERE list_bool_or($broken)
UNION ALL SELECT 'incomplete', count(*) FROM rows WHERE $incomplete
