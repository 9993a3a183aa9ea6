SELECT * FROM (VALUES (1, 'Positivo (1)'), (0, 'Negativo (0)')) AS statuses(status_code, status)
