WITH counts AS (
    SELECT activity_id,
           date_trunc('month', timezone('UTC', first_enrolled_at))::DATE AS month_start,
           count(*) AS n
    FROM pairs WHERE first_enrolled_at IS NOT NULL
    GROUP BY ALL
), months AS (
    SELECT activity_id,
           unnest(generate_series(min(month_start), (SELECT max(month_start) FROM counts),
                                  INTERVAL 1 MONTH))::DATE AS month_start
    FROM counts GROUP BY activity_id
)
SELECT activity_id, month_start, coalesce(n, 0) AS new_members,
       (sum(n) OVER by_month)::BIGINT AS total_members,
       coalesce(n, 0) - lag(coalesce(n, 0)) OVER by_month AS change_on_previous
FROM months LEFT JOIN counts USING (activity_id, month_start)
WINDOW by_month AS (PARTITION BY activity_id ORDER BY month_start)
