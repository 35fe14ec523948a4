SELECT j.change_id AS join_id, l.change_id AS leave_id, member_id, activity_id,
       j.changed_at AS joined_at, l.changed_at AS left_at
FROM enrollment_events j JOIN enrollment_events l USING (member_id, activity_id)
WHERE j.kind = 'join' AND l.kind = 'leave'
  AND (j.changed_at, j.change_id) < (l.changed_at, l.change_id)
  AND epoch_us(l.changed_at) - epoch_us(j.changed_at) <= 86400000000
