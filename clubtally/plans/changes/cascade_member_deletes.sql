SELECT member_id,
       (SELECT count(*) FROM members t WHERE t.member_id = d.member_id) AS n_member_rows,
       (SELECT count(*) FROM enrollments t WHERE t.member_id = d.member_id) AS n_enrollment_rows,
       (SELECT count(*) FROM enrollment_changes t WHERE t.member_id = d.member_id) AS n_change_rows
FROM (SELECT member_id FROM member_events EXCEPT SELECT member_id FROM current_members) d
