SELECT coalesce(exam_ts, received_ts)::DATE AS exam_day, count(*) AS n_records,
    count(*) FILTER (received_ts > exam_ts + INTERVAL 168 HOUR) AS n_late,
    count(*) FILTER ($incomplete) AS n_incomplete,
    count(*) FILTER (broken[1]) AS pressure_swapped,
    count(*) FILTER (broken[2]) AS bad_ap_hi, count(*) FILTER (broken[3]) AS bad_ap_lo,
    count(*) FILTER (broken[4]) AS bad_height, count(*) FILTER (broken[5]) AS bad_weight
FROM (SELECT *, $broken AS broken FROM patient_records) GROUP BY exam_day
