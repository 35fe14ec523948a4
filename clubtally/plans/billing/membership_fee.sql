SELECT member_id, member_name, type_name, base_fee FROM typed_members
