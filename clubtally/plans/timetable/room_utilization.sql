WITH minutes AS (
    SELECT room_id, iso_weekday, count(*) AS n_running,
           count(*) FILTER (m = start_minute) AS n_starting
    FROM (SELECT *, unnest(range(start_minute, end_minute)) AS m FROM valid_slots)
    GROUP BY room_id, iso_weekday, m
)
SELECT room_id, iso_weekday, coalesce(sum(n_starting), 0)::BIGINT AS n_slots,
       coalesce(sum(n_running), 0)::BIGINT AS booked_minutes,
       count(n_running)::INT AS occupied_minutes, coalesce(max(n_running), 0) AS peak_slots
FROM (SELECT room_id, unnest(range(1, 8))::INT AS iso_weekday FROM rooms)
LEFT JOIN minutes USING (room_id, iso_weekday)
GROUP BY ALL
