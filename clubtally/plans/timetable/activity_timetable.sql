SELECT activity_id, activity_name, slot_id, iso_weekday, start_minute, end_minute
FROM activities LEFT JOIN timetable USING (activity_id)
