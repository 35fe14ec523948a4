WITH attendance AS (
    SELECT *, max(end_minute) OVER (
               PARTITION BY member_id, iso_weekday ORDER BY start_minute, slot_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until
    FROM pairs JOIN valid_slots USING (activity_id)
)
SELECT member_id,
       list(struct_pack(iso_weekday, start_minute, slot_id, end_minute, activity_id, room_id)
            ORDER BY iso_weekday, start_minute, slot_id) AS slots,
       count(DISTINCT iso_weekday)::INT AS n_days,
       sum(greatest(end_minute - greatest(start_minute, coalesce(busy_until, 0)), 0))::INT
           AS busy_minutes
FROM attendance GROUP BY member_id
