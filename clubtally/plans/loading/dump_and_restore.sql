WITH table_rows(table_name, cells) AS (
    SELECT 'member_types', [type_id::VARCHAR, type_name, base_fee::VARCHAR,
        is_gold::INT::VARCHAR] FROM member_types
    UNION ALL
    SELECT 'members', [member_id::VARCHAR, member_name, type_id::VARCHAR] FROM members
    UNION ALL
    SELECT 'activities', [activity_id::VARCHAR, activity_name, extra_fee::VARCHAR,
        gold_discount::VARCHAR] FROM activities
    UNION ALL
    SELECT 'rooms', [room_id::VARCHAR, room_name] FROM rooms
    UNION ALL
    SELECT 'timetable', [slot_id::VARCHAR, activity_id::VARCHAR, room_id::VARCHAR,
        iso_weekday::VARCHAR, start_minute::VARCHAR, end_minute::VARCHAR] FROM timetable
    UNION ALL
    SELECT 'professors', [professor_id::VARCHAR, professor_name] FROM professors
    UNION ALL
    SELECT 'teaches', [professor_id::VARCHAR, activity_id::VARCHAR] FROM teaches
    UNION ALL
    SELECT 'enrollments', [member_id::VARCHAR, activity_id::VARCHAR,
        strftime(timezone('UTC', enrolled_at), '%Y-%m-%d %H:%M:%S.%f'),
        strftime(timezone('UTC', received_at), '%Y-%m-%d %H:%M:%S.%f')] FROM enrollments
), escaped AS (
    SELECT table_name, [
        coalesce(replace(replace(replace(replace(replace(
            cell, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), chr(0), '\0'), '\N')
        FOR cell IN cells
    ] AS fields
    FROM table_rows
)
SELECT table_name, list_aggregate(fields, 'string_agg', chr(9)) AS dump_line, count(*) AS n_rows
FROM escaped
GROUP BY ALL
