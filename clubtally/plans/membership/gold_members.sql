SELECT member_id, member_name FROM typed_members WHERE is_gold
