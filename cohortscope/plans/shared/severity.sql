-- The rank of the stripped label in the column `bp_label`.
CASE WHEN lower(bp_label) = 'normal' THEN 0
     WHEN lower(bp_label) = 'elevated' THEN 1
     WHEN lower(bp_label) IN ('hypertension stage 1', 'stage 1', 'htn stage 1') THEN 2
     WHEN lower(bp_label) IN ('hypertension stage 2', 'stage 2', 'htn stage 2') THEN 3
     WHEN lower(bp_label) IN ('hypertensive crisis', 'crisis') THEN 4
     ELSE 99 END
