SELECT timezone('UTC', date_trunc('hour', timezone('UTC', enrolled_at))) AS hour_start,
       count(*) FILTER (NOT is_late) AS n_on_time, count(*) FILTER (is_late) AS n_late,
       count(DISTINCT member_id) FILTER (NOT is_late) AS n_members
FROM (SELECT DISTINCT *, epoch_us(received_at) - epoch_us(enrolled_at) > 86400000000 AS is_late
      FROM enrollments
      WHERE member_id IS NOT NULL AND activity_id IS NOT NULL AND enrolled_at IS NOT NULL)
GROUP BY ALL
