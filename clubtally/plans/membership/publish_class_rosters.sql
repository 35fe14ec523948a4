SELECT activity_id, member_id, member_name, type_name, first_enrolled_at,
       row_number() OVER (
           PARTITION BY activity_id ORDER BY first_enrolled_at NULLS LAST, member_id) AS roster_no,
       count(*) OVER (PARTITION BY activity_id) AS class_size
FROM pairs JOIN typed_members USING (member_id) JOIN activities USING (activity_id)
