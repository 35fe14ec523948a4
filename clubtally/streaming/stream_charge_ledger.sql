SELECT member_id, activity_id,
       CASE WHEN member_id NOT IN (SELECT member_id FROM typed_members) THEN 'bad_member'
            WHEN amount_due IS NULL THEN 'bad_activity'
            ELSE 'charged' END AS status,
       amount_due
FROM pairs LEFT JOIN charges USING (member_id, activity_id)
