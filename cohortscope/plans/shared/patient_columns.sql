['id', 'age', 'gender', 'height', 'weight', 'ap_hi', 'ap_lo', 'cholesterol', 'gluc',
 'smoke', 'alco', 'active', 'cardio', 'bp_category_encoded']
