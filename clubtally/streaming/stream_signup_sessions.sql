WITH gaps AS (
    SELECT *, epoch_us(enrolled_at)
              - lag(epoch_us(enrolled_at)) OVER (PARTITION BY member_id ORDER BY enrolled_at) AS gap
    FROM dated_signups
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000)
              OVER (PARTITION BY member_id ORDER BY enrolled_at) AS session_no
    FROM gaps
)
SELECT member_id, min(enrolled_at) AS session_start, max(enrolled_at) AS session_end,
       count(*) AS n_signups, list_sort(list(DISTINCT activity_id)) AS activity_ids
FROM numbered GROUP BY member_id, session_no
