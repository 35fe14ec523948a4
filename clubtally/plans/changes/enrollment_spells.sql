WITH steps AS (
    SELECT member_id, activity_id, 0 AS step, 'join' AS kind, first_enrolled_at AS moment FROM pairs
    UNION ALL
    SELECT member_id, activity_id, row_number() OVER (ORDER BY changed_at, change_id),
           kind, changed_at
    FROM enrollment_events
), turns AS (
    SELECT * FROM steps
    QUALIFY kind <> lag(kind, 1, 'leave') OVER (PARTITION BY member_id, activity_id ORDER BY step)
)
SELECT member_id, activity_id, ((row_number() OVER in_time + 1) // 2)::INT AS spell_no,
       moment AS started_at, lead(moment) OVER in_time AS ended_at
FROM turns
WINDOW in_time AS (PARTITION BY member_id, activity_id ORDER BY step)
QUALIFY kind = 'join'
