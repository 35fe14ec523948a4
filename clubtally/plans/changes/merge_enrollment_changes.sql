SELECT member_id, activity_id, in_snapshot, last_change_id FROM pair_states WHERE is_enrolled
