SELECT member_id, member_name, type_id, last_change_id FROM current_members
