SELECT row_pos, status FROM $prepared LEFT JOIN $statuses ON status_code = cardio
