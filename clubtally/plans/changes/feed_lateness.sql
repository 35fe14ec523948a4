WITH arrivals(table_name, received_at, event_at, n) AS (
    SELECT 'enrollments', received_at, enrolled_at, count(*) FROM enrollments
    WHERE enrolled_at IS NOT NULL GROUP BY member_id, activity_id, enrolled_at, received_at
    UNION ALL
    SELECT 'member_changes', received_at, changed_at, count(*) FROM member_changes
    GROUP BY change_id, changed_at, received_at
    UNION ALL
    SELECT 'enrollment_changes', received_at, changed_at, count(*) FROM enrollment_changes
    GROUP BY change_id, changed_at, received_at
    UNION ALL
    SELECT 'price_changes', received_at, changed_at, count(*) FROM price_changes
    GROUP BY change_id, changed_at, received_at
), compared AS (
    SELECT *, epoch_us(received_at) - epoch_us(event_at) AS delay,
           max(event_at) OVER (PARTITION BY table_name ORDER BY epoch_us(received_at)
                               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM arrivals
)
SELECT table_name, timezone('UTC', received_at)::DATE AS received_day, count(*) AS n_rows,
       sum(n - 1)::BIGINT AS n_repeats, count(*) FILTER (delay > 86400000000) AS n_late,
       count(*) FILTER (event_at < newest) AS n_out_of_order, max(delay) AS max_delay_micros
FROM compared GROUP BY ALL
