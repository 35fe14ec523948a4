SELECT * FROM (
    SELECT j.change_id, j.member_id, j.activity_id, j.changed_at,
           CASE WHEN e.kind = 'delete' THEN 'deleted'
                WHEN e.kind IS NULL AND j.member_id NOT IN (SELECT member_id FROM members)
                    THEN 'unknown' END AS reason
    FROM enrollment_events j
    LEFT JOIN member_events e ON e.member_id = j.member_id AND e.changed_at <= j.changed_at
    WHERE j.kind = 'join'
    QUALIFY row_number() OVER (
        PARTITION BY j.change_id ORDER BY e.changed_at DESC, e.change_id DESC) = 1
)
WHERE reason IS NOT NULL
