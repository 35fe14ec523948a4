SELECT member_id, member_name, activity_id, activity_name
FROM pairs JOIN settled_members USING (member_id) JOIN activities USING (activity_id)
