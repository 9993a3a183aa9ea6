SELECT row_pos, cholesterol, gluc, chol_label, gluc_label FROM $prepared
