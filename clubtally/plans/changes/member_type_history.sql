WITH states AS (
    SELECT member_id, NULL::TIMESTAMPTZ AS changed_at, true AS present, type_id FROM settled_members
    UNION ALL
    SELECT member_id, changed_at, kind <> 'delete', if(kind <> 'delete', type_id, NULL)
    FROM member_events
    QUALIFY change_id = max(change_id) OVER (PARTITION BY member_id, changed_at)
), turns AS (
    SELECT * FROM states
    WINDOW in_time AS (PARTITION BY member_id ORDER BY changed_at NULLS FIRST)
    QUALIFY present <> lag(present, 1, false) OVER in_time
         OR type_id IS DISTINCT FROM lag(type_id) OVER in_time
), periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY member_id ORDER BY changed_at NULLS FIRST)
               AS valid_to
    FROM turns
)
SELECT member_id,
       (row_number() OVER (PARTITION BY member_id ORDER BY changed_at NULLS FIRST))::INT
           AS version_no,
       type_id, changed_at AS valid_from, valid_to
FROM periods WHERE present
