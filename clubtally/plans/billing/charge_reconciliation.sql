WITH judged AS (
    SELECT member_id, extra_fee,
           CASE WHEN member_id IS NULL OR activity_id IS NULL THEN 'null_id'
                WHEN row_number() OVER (PARTITION BY member_id, activity_id) > 1 THEN 'repeat'
                WHEN member_id NOT IN (SELECT member_id FROM members) THEN 'unknown_member'
                WHEN member_id NOT IN (SELECT member_id FROM settled_members)
                    THEN 'conflicting_member'
                WHEN member_id NOT IN (SELECT member_id FROM typed_members) THEN 'unknown_type'
                WHEN a.activity_id IS NULL THEN 'unknown_activity'
                WHEN activity_id NOT IN (SELECT activity_id FROM priced_activities) THEN 'bad_price'
                ELSE 'charged' END AS outcome
    FROM enrollments LEFT JOIN activities a USING (activity_id)
)
SELECT outcome, count(*) AS n_rows, count(DISTINCT member_id) AS n_members,
       coalesce(sum(extra_fee) FILTER (extra_fee >= 0), 0)::DECIMAL(18, 2) AS list_value
FROM judged GROUP BY outcome
