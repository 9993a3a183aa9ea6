SELECT site_id, unnest((SELECT list(cohorts) FROM $cohorts AS cohorts), recursive := true)
FROM (SELECT DISTINCT site_id FROM patient_records WHERE site_id IS NOT NULL)
