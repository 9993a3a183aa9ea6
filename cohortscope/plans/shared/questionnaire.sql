SELECT id, $age_bin AS age_bin,
    CASE gender WHEN 2 THEN 'Feminino' WHEN 1 THEN 'Masculino' END AS gender_label,
    CASE WHEN smoke IN (1, 2) THEN smoke - 1 END AS smoke,
    CASE WHEN alco IN (1, 2) THEN alco - 1 END AS alco,
    CASE WHEN active IN (1, 2) THEN active - 1 END AS active, cardio
FROM (SELECT *, age AS age_years FROM survey_records)
