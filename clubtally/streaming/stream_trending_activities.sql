WITH counts AS (
    SELECT timezone('UTC', (timezone('UTC', enrolled_at)::DATE - back::INT)::TIMESTAMP)
               AS window_start,
           activity_id, count(*) AS n_signups
    FROM dated_signups, range(7) t(back)
    GROUP BY ALL
)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY n_signups DESC, activity_id))::INT
           AS place_no,
       activity_id, n_signups
FROM counts QUALIFY place_no <= 10
