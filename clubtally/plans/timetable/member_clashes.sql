WITH attendance AS (
    SELECT * FROM pairs JOIN valid_slots USING (activity_id)
), slot_pairs AS (
    SELECT member_id, a.activity_id AS activity_a, b.activity_id AS activity_b,
           least(a.end_minute, b.end_minute) - greatest(a.start_minute, b.start_minute) AS shared
    FROM attendance a JOIN attendance b USING (member_id, iso_weekday)
)
SELECT member_id, activity_a, activity_b, count(*) AS n_clashes,
       sum(shared)::BIGINT AS overlap_minutes
FROM slot_pairs WHERE activity_a < activity_b AND shared > 0
GROUP BY ALL
