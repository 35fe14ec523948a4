WITH blocks AS (
    SELECT room_id, iso_weekday, start_minute, end_minute
    FROM valid_slots SEMI JOIN rooms USING (room_id)
    UNION ALL
    SELECT room_id, unnest(range(1, 8))::INT, 1440, 1440 FROM rooms
), gaps AS (
    SELECT room_id, iso_weekday,
           coalesce(max(end_minute) OVER (
               PARTITION BY room_id, iso_weekday ORDER BY start_minute
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS free_from,
           start_minute AS free_until
    FROM blocks
)
SELECT *, free_until - free_from AS free_minutes FROM gaps WHERE free_from < free_until
