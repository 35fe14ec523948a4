WITH declared AS (
    SELECT table_name, unnest(column_names) AS column_name
    FROM (VALUES
        ('member_types', ['type_id', 'type_name', 'base_fee', 'is_gold']),
        ('members', ['member_id', 'member_name', 'type_id']),
        ('activities', ['activity_id', 'activity_name', 'extra_fee', 'gold_discount']),
        ('rooms', ['room_id', 'room_name']),
        ('timetable', ['slot_id', 'activity_id', 'room_id',
                       'iso_weekday', 'start_minute', 'end_minute']),
        ('professors', ['professor_id', 'professor_name']),
        ('teaches', ['professor_id', 'activity_id']),
        ('enrollments', ['member_id', 'activity_id', 'enrolled_at', 'received_at'])
    ) t(table_name, column_names)
)
SELECT table_name, column_name, count(c.table_name) AS n_rows,
       count(c.table_name) - count(cell) AS n_null, count(DISTINCT cell) AS n_distinct
FROM declared LEFT JOIN snapshot_cells c USING (table_name, column_name)
GROUP BY ALL
