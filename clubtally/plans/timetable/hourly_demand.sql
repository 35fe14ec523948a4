WITH minutes AS (
    SELECT *, (m // 60)::INT AS hour_of_day,
           count(*) OVER (PARTITION BY iso_weekday, m) AS n_running
    FROM (SELECT *, unnest(range(start_minute, end_minute)) AS m FROM valid_slots)
), supply AS (
    SELECT iso_weekday, hour_of_day, count(DISTINCT slot_id) AS n_slots,
           count(DISTINCT room_id) AS n_rooms, max(n_running) AS peak_slots
    FROM minutes GROUP BY ALL
), demand AS (
    SELECT iso_weekday, hour_of_day, count(DISTINCT member_id) AS n_members
    FROM (SELECT DISTINCT iso_weekday, hour_of_day, activity_id FROM minutes)
    JOIN pairs USING (activity_id) GROUP BY ALL
)
SELECT iso_weekday, hour_of_day, coalesce(n_slots, 0) AS n_slots, coalesce(n_rooms, 0) AS n_rooms,
       coalesce(n_members, 0) AS n_members, coalesce(peak_slots, 0) AS peak_slots
FROM (SELECT (h // 24 + 1)::INT AS iso_weekday, (h % 24)::INT AS hour_of_day FROM range(168) t(h))
LEFT JOIN supply USING (iso_weekday, hour_of_day) LEFT JOIN demand USING (iso_weekday, hour_of_day)
