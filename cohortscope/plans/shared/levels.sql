SELECT * FROM (
    VALUES (1, 'Normal'), (2, 'Acima do normal'), (3, 'Muito acima do normal')
) AS levels(position, cat)
