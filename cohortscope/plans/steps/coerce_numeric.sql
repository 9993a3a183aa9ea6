SELECT row_pos, $number AS smoke, if(isnan(alco), NULL, alco) AS alco, active::DOUBLE AS active,
    cardio::DOUBLE AS cardio
FROM (SELECT *, smoke AS text FROM patient_records)
