WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY activity_id) AS n FROM pairs
), shared AS (
    SELECT a.activity_id AS activity_a, b.activity_id AS activity_b, count(*) AS n_both,
           a.n AS n_a, b.n AS n_b
    FROM sized a JOIN sized b USING (member_id)
    WHERE a.activity_id < b.activity_id
    GROUP BY ALL
)
SELECT *, n_both / (n_a + n_b - n_both) AS jaccard,
       n_both::DOUBLE * (SELECT count(DISTINCT member_id) FROM pairs) / (n_a::DOUBLE * n_b) AS lift
FROM shared WHERE n_both >= 3
