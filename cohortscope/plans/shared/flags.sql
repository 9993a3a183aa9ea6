-- One row per record and known flag.
SELECT age_bin, gender_label, metric, (flag >= 1)::INT AS status_code
FROM $records UNPIVOT (flag FOR metric IN (smoke, alco, active, cardio))
