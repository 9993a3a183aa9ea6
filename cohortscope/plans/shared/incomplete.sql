-- Whether any stored patient column of the row is null or NaN.
id IS NULL OR age IS NULL OR gender IS NULL OR height IS NULL OR coalesce(isnan(weight), true)
OR ap_hi IS NULL OR ap_lo IS NULL OR cholesterol IS NULL OR gluc IS NULL OR smoke IS NULL
OR coalesce(isnan(alco), true) OR active IS NULL OR cardio IS NULL OR bp_category_encoded IS NULL
