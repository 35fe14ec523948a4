SELECT * FROM (
    SELECT member_id, activity_id, amount_due,
           NOT EXISTS (FROM valid_slots s JOIN rooms USING (room_id)
                       WHERE s.activity_id = c.activity_id) AS no_slot,
           NOT EXISTS (FROM known_teaching t WHERE t.activity_id = c.activity_id) AS no_professor
    FROM charges c
)
WHERE no_slot OR no_professor
