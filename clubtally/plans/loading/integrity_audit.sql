WITH primary_keys(table_name, column_name) AS (
    VALUES ('member_types', 'type_id'), ('members', 'member_id'), ('activities', 'activity_id'),
           ('rooms', 'room_id'), ('timetable', 'slot_id'), ('professors', 'professor_id')
), key_cells AS (
    SELECT * FROM snapshot_cells SEMI JOIN primary_keys USING (table_name, column_name)
    WHERE cell IS NOT NULL
), offences(table_name, column_name, rule) AS (
    SELECT table_name, column_name, 'null_value' FROM snapshot_cells WHERE cell IS NULL
    UNION ALL
    SELECT table_name, column_name, 'duplicate_key' FROM key_cells
    QUALIFY count(*) OVER (PARTITION BY table_name, cell) > 1
    UNION ALL
    SELECT table_name, column_name, 'orphan'
    FROM snapshot_cells
    SEMI JOIN primary_keys USING (column_name) ANTI JOIN key_cells USING (column_name, cell)
    WHERE cell IS NOT NULL
    UNION ALL
    SELECT 'member_types', 'base_fee', 'out_of_range' FROM member_types WHERE base_fee < 0
    UNION ALL
    SELECT 'activities', 'extra_fee', 'out_of_range' FROM activities WHERE extra_fee < 0
    UNION ALL
    SELECT 'activities', 'gold_discount', 'out_of_range' FROM activities
    WHERE gold_discount NOT BETWEEN 0 AND 1
    UNION ALL
    SELECT 'timetable', 'iso_weekday', 'out_of_range' FROM timetable
    WHERE iso_weekday NOT BETWEEN 1 AND 7
    UNION ALL
    SELECT 'timetable', 'start_minute', 'out_of_range' FROM timetable
    WHERE start_minute NOT BETWEEN 0 AND 1439
    UNION ALL
    SELECT 'timetable', 'end_minute', 'out_of_range' FROM timetable
    WHERE end_minute > 1440 OR end_minute <= start_minute
)
SELECT *, count(*) AS n_rows FROM offences GROUP BY ALL
