WITH staff AS (
    SELECT activity_id,
           list(struct_pack(professor_id, professor_name) ORDER BY professor_id) AS people
    FROM teaching JOIN professors USING (professor_id)
    GROUP BY activity_id
)
SELECT slot_id, iso_weekday,
       printf('%02d:%02d', start_minute // 60, start_minute % 60) AS starts,
       printf('%02d:%02d', end_minute // 60, end_minute % 60) AS ends,
       activity_id, activity_name, room_id, room_name, coalesce(people, []) AS professors
FROM valid_slots JOIN activities USING (activity_id) JOIN rooms USING (room_id)
LEFT JOIN staff USING (activity_id)
