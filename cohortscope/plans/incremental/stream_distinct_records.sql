SELECT DISTINCT * REPLACE (
    if(isnan(weight), NULL, weight) AS weight, if(isnan(alco), NULL, alco) AS alco)
FROM coded_records
