['age_years', 'gender_label', 'chol_label', 'gluc_label']
