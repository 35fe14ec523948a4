WITH judged_types AS (
    SELECT *, CASE WHEN count(type_id) OVER (PARTITION BY type_id) > 1 THEN 'duplicate_key'
                   WHEN type_id IS NULL OR type_name IS NULL OR base_fee IS NULL OR is_gold IS NULL
                       THEN 'null_value'
                   WHEN base_fee < 0 THEN 'out_of_range' END AS fault
    FROM (SELECT *, count(*) AS n FROM member_types GROUP BY ALL)
), judged_members AS (
    SELECT *, CASE WHEN count(member_id) OVER (PARTITION BY member_id) > 1 THEN 'duplicate_key'
                   WHEN member_id IS NULL OR member_name IS NULL OR type_id IS NULL
                       THEN 'null_value'
                   WHEN type_id NOT IN (SELECT type_id FROM judged_types WHERE fault IS NULL)
                       THEN 'orphan' END AS fault
    FROM (SELECT *, count(*) AS n FROM members GROUP BY ALL)
), judged_activities AS (
    SELECT *, CASE WHEN count(activity_id) OVER (PARTITION BY activity_id) > 1 THEN 'duplicate_key'
                   WHEN activity_id IS NULL OR activity_name IS NULL OR extra_fee IS NULL
                       OR gold_discount IS NULL THEN 'null_value'
                   WHEN extra_fee < 0 OR gold_discount NOT BETWEEN 0 AND 1
                       THEN 'out_of_range' END AS fault
    FROM (SELECT *, count(*) AS n FROM activities GROUP BY ALL)
), accepted_activities AS (
    SELECT activity_id FROM judged_activities WHERE fault IS NULL
), judged_rooms AS (
    SELECT *, CASE WHEN count(room_id) OVER (PARTITION BY room_id) > 1 THEN 'duplicate_key'
                   WHEN room_id IS NULL OR room_name IS NULL THEN 'null_value' END AS fault
    FROM (SELECT *, count(*) AS n FROM rooms GROUP BY ALL)
), judged_professors AS (
    SELECT *, CASE WHEN count(professor_id) OVER (PARTITION BY professor_id) > 1
                       THEN 'duplicate_key'
                   WHEN professor_id IS NULL OR professor_name IS NULL
                       THEN 'null_value' END AS fault
    FROM (SELECT *, count(*) AS n FROM professors GROUP BY ALL)
), judged_slots AS (
    SELECT *, CASE WHEN count(slot_id) OVER (PARTITION BY slot_id) > 1 THEN 'duplicate_key'
                   WHEN slot_id IS NULL OR activity_id IS NULL OR room_id IS NULL
                       OR iso_weekday IS NULL OR start_minute IS NULL OR end_minute IS NULL
                       THEN 'null_value'
                   WHEN slot_id NOT IN (SELECT slot_id FROM valid_slots) THEN 'out_of_range'
                   WHEN activity_id NOT IN (FROM accepted_activities)
                       OR room_id NOT IN (SELECT room_id FROM judged_rooms WHERE fault IS NULL)
                       THEN 'orphan' END AS fault
    FROM (SELECT *, count(*) AS n FROM timetable GROUP BY ALL)
), judged_teaches AS (
    SELECT *, CASE WHEN professor_id IS NULL OR activity_id IS NULL THEN 'null_value'
                   WHEN activity_id NOT IN (FROM accepted_activities) OR professor_id NOT IN (
                       SELECT professor_id FROM judged_professors WHERE fault IS NULL)
                       THEN 'orphan' END AS fault
    FROM (SELECT *, count(*) AS n FROM teaches GROUP BY ALL)
), judged_enrollments AS (
    SELECT *, CASE WHEN member_id IS NULL OR activity_id IS NULL OR enrolled_at IS NULL
                       OR received_at IS NULL THEN 'null_value'
                   WHEN activity_id NOT IN (FROM accepted_activities) OR member_id NOT IN (
                       SELECT member_id FROM judged_members WHERE fault IS NULL)
                       THEN 'orphan' END AS fault
    FROM (SELECT *, count(*) AS n FROM enrollments GROUP BY ALL)
), judged(table_name, fault, n) AS (
    SELECT 'member_types', fault, n FROM judged_types
    UNION ALL SELECT 'members', fault, n FROM judged_members
    UNION ALL SELECT 'activities', fault, n FROM judged_activities
    UNION ALL SELECT 'rooms', fault, n FROM judged_rooms
    UNION ALL SELECT 'professors', fault, n FROM judged_professors
    UNION ALL SELECT 'timetable', fault, n FROM judged_slots
    UNION ALL SELECT 'teaches', fault, n FROM judged_teaches
    UNION ALL SELECT 'enrollments', fault, n FROM judged_enrollments
)
SELECT table_name, coalesce(fault, 'accepted') AS outcome, count(*) AS n_rows
FROM judged GROUP BY ALL
UNION ALL
SELECT table_name, 'repeat', sum(n - 1)::BIGINT FROM judged WHERE n > 1 GROUP BY ALL
