SELECT a.slot_id AS slot_a, b.slot_id AS slot_b, room_id, iso_weekday,
       greatest(a.start_minute, b.start_minute) AS overlap_start,
       least(a.end_minute, b.end_minute) - overlap_start AS overlap_minutes
FROM valid_slots a JOIN valid_slots b USING (room_id, iso_weekday)
WHERE slot_a < slot_b AND overlap_minutes > 0
