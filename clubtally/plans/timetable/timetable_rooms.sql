SELECT slot_id, activity_id, iso_weekday, start_minute, end_minute, room_id, room_name
FROM timetable JOIN rooms USING (room_id)
