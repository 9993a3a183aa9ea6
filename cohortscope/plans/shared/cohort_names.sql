SELECT * FROM (
    VALUES ('smoke', 1, 'Fumantes'), ('smoke', 0, 'Não fumantes'),
           ('alco', 1, 'Quem consome álcool'), ('alco', 0, 'Quem não consome álcool'),
           ('active', 1, 'Ativos fisicamente'), ('active', 0, 'Não ativos'),
           ('cardio', 1, 'Com cardiopatia'), ('cardio', 0, 'Sem cardiopatia')
) AS names(metric, status_code, cohort)
