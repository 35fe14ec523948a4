WITH taught AS (
    SELECT professor_id, count(*) AS n_activities, count(*) FILTER (n_staff = 1) AS n_sole
    FROM (SELECT *, count(*) OVER (PARTITION BY activity_id) AS n_staff FROM known_teaching)
    GROUP BY ALL
), duties AS (
    SELECT professor_id, count(*) AS n_slots, sum(end_minute - start_minute)::BIGINT AS minutes
    FROM known_teaching JOIN valid_slots USING (activity_id) GROUP BY ALL
), reach AS (
    SELECT professor_id, count(DISTINCT member_id) AS n_members
    FROM known_teaching JOIN pairs USING (activity_id) GROUP BY ALL
)
SELECT professor_id, coalesce(n_activities, 0) AS n_activities,
       coalesce(n_sole, 0) AS n_sole_activities, coalesce(n_slots, 0) AS n_slots,
       coalesce(minutes, 0) AS weekly_minutes, coalesce(n_members, 0) AS n_members
FROM professors LEFT JOIN taught USING (professor_id) LEFT JOIN duties USING (professor_id)
LEFT JOIN reach USING (professor_id)
