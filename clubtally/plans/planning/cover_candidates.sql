WITH duties AS (
    SELECT * FROM teaching JOIN valid_slots USING (activity_id)
), loads AS (
    SELECT professor_id, sum(end_minute - start_minute)::BIGINT AS weekly_minutes
    FROM duties GROUP BY professor_id
)
SELECT slot_id,
       (row_number() OVER (PARTITION BY slot_id ORDER BY weekly_minutes, professor_id))::INT
           AS choice_no,
       professor_id, weekly_minutes
FROM valid_slots s
JOIN (SELECT DISTINCT room_id, professor_id FROM duties) staff USING (room_id)
JOIN loads USING (professor_id)
WHERE s.activity_id IS NOT NULL AND NOT EXISTS (
    FROM duties d
    WHERE d.professor_id = staff.professor_id AND d.iso_weekday = s.iso_weekday
      AND d.start_minute < s.end_minute AND s.start_minute < d.end_minute)
QUALIFY choice_no <= 3
