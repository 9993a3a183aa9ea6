-- The band of the column `age_years`.
CASE WHEN age_years < 0 THEN NULL WHEN age_years < 30 THEN '<30'
     WHEN age_years < 40 THEN '30–39' WHEN age_years < 50 THEN '40–49'
     WHEN age_years < 60 THEN '50–59' WHEN age_years < 70 THEN '60–69'
     WHEN age_years < 120 THEN '70+' END
