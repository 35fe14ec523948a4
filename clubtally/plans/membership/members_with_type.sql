SELECT member_id, member_name, type_id, type_name, is_gold FROM typed_members
