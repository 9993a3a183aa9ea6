WITH base AS (
    SELECT * EXCLUDE (row_pos, site_id, exam_ts, note, received_ts)
    FROM patient_records WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY exam_ts DESC NULLS LAST, row_pos DESC) = 1
), winners AS $winning_updates
SELECT *, 'kept' AS origin FROM base ANTI JOIN winners USING (id)
UNION ALL
SELECT * EXCLUDE (update_id, op, changed_ts), if(id IN (SELECT id FROM base), 'updated', 'inserted')
FROM winners WHERE op = 'upsert'
