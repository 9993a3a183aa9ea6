SELECT * FROM (
    VALUES (1, '<30'), (2, '30–39'), (3, '40–49'), (4, '50–59'), (5, '60–69'), (6, '70+')
) AS bands(position, age_bin)
