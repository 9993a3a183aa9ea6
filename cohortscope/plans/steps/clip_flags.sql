SELECT row_pos, smoke, alco, active, cardio FROM $prepared
