SELECT date_trunc('month', timezone('UTC', received_at))::DATE AS month_start, count(*) AS n_rows,
       count(DISTINCT member_id) AS n_members, count(DISTINCT activity_id) AS n_activities,
       min(enrolled_at) AS first_enrolled_at, max(enrolled_at) AS last_enrolled_at
FROM enrollments GROUP BY ALL
