WITH exams AS (
    SELECT id, exam_ts, arg_max($severity, row_pos) AS rank FROM $records
    WHERE id IS NOT NULL AND exam_ts IS NOT NULL AND bp_label IS NOT NULL GROUP BY id, exam_ts
), steps AS (
    SELECT lag(rank) OVER history AS from_rank, rank AS to_rank,
        exam_ts::DATE - lag(exam_ts::DATE) OVER history AS days
    FROM exams WINDOW history AS (PARTITION BY id ORDER BY exam_ts)
)
SELECT from_rank, to_rank, count(*) AS n, n / sum(n) OVER (PARTITION BY from_rank) AS share,
    avg(days) AS mean_days
FROM steps WHERE from_rank IS NOT NULL GROUP BY from_rank, to_rank
