WITH days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS session_date
    FROM (SELECT timezone('UTC', changed_at)::DATE AS day FROM enrollment_changes)
), sessions AS (
    SELECT slot_id, session_date, activity_id, room_id,
           timezone('UTC', session_date + to_minutes(start_minute)) AS starts_at
    FROM valid_slots JOIN days ON isodow(session_date) = iso_weekday
    WHERE activity_id IS NOT NULL
), attending AS (
    SELECT slot_id, session_date, member_id
    FROM sessions JOIN (FROM pairs UNION ALL BY NAME FROM enrollment_events) USING (activity_id)
    WHERE changed_at IS NULL OR changed_at <= starts_at
    GROUP BY ALL
    HAVING last(coalesce(kind, 'join') ORDER BY changed_at NULLS FIRST, change_id) = 'join'
)
SELECT slot_id, session_date, activity_id, room_id, starts_at, count(member_id) AS n_members,
       capacity, if(capacity IS NULL, NULL, greatest(n_members - capacity, 0)) AS n_over
FROM sessions LEFT JOIN room_sites USING (room_id) LEFT JOIN attending USING (slot_id, session_date)
GROUP BY slot_id, session_date, activity_id, room_id, starts_at, capacity
