SELECT field, coalesce(registry.verdict, 'absent') AS registry_value,
    coalesce(answers.verdict, 'absent') AS survey_value, count(*) AS n_patients
FROM (WITH rows AS $records SELECT * FROM $verdicts) AS registry
FULL JOIN (WITH rows AS $questionnaire SELECT * FROM $verdicts) AS answers USING (id, field)
GROUP BY ALL
