WITH duties AS (
    SELECT * FROM valid_slots
    JOIN (SELECT *, count(*) OVER (PARTITION BY activity_id) > 1 AS is_shared FROM teaching)
        USING (activity_id)
)
SELECT professor_id, a.slot_id AS slot_a, b.slot_id AS slot_b, iso_weekday,
       least(a.end_minute, b.end_minute) - greatest(a.start_minute, b.start_minute)
           AS overlap_minutes,
       a.is_shared OR b.is_shared AS has_colleague
FROM duties a JOIN duties b USING (professor_id, iso_weekday)
WHERE slot_a < slot_b AND overlap_minutes > 0
