WITH digits AS (
    SELECT site_id, measure, list(value % 10) AS endings, count(*) AS n
    FROM $measures JOIN patient_records USING (row_pos)
    WHERE site_id IS NOT NULL AND measure IN ('ap_hi', 'ap_lo') GROUP BY ALL
), counted AS (
    SELECT *, [len([1 FOR ending IN endings IF ending = digit]) FOR digit IN range(10)] AS counts
    FROM digits
)
SELECT site_id, measure, n, counts[1] / n AS share_ending_in_0,
    100 * sqrt(list_sum([(seen - n / 10) ** 2 / (n / 10) FOR seen IN counts]) / (9 * n)) AS score
FROM counted
