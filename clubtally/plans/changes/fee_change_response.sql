WITH settings AS (
    FROM price_events WHERE extra_fee IS NOT NULL
    QUALIFY change_id = max(change_id) OVER (PARTITION BY activity_id, changed_at)
), changes AS (
    SELECT change_id, activity_id, changed_at,
           lag(s.extra_fee, 1, a.extra_fee) OVER (PARTITION BY activity_id ORDER BY changed_at)
               AS old_fee,
           s.extra_fee AS new_fee
    FROM settings s JOIN activities a USING (activity_id)
    QUALIFY old_fee IS DISTINCT FROM new_fee
), turns AS (
    SELECT activity_id, epoch_us(changed_at) AS micros, coalesce(kind, 'join') = 'join' AS is_join
    FROM (FROM pairs UNION ALL BY NAME FROM enrollment_events)
    QUALIFY is_join <> lag(is_join, 1, false) OVER (
        PARTITION BY member_id, activity_id ORDER BY changed_at NULLS FIRST, change_id)
), around AS (
    SELECT *, coalesce(floor((micros - epoch_us(changed_at)) / (336 * 3600e6)), -9) AS fortnight
    FROM changes LEFT JOIN turns USING (activity_id)
)
SELECT change_id, activity_id, changed_at, old_fee, new_fee,
       count(*) FILTER (fortnight < 0 AND is_join) - count(*) FILTER (fortnight < 0 AND NOT is_join)
           AS n_members,
       count(*) FILTER (fortnight = -1 AND is_join) AS joins_before,
       count(*) FILTER (fortnight = -1 AND NOT is_join) AS leaves_before,
       count(*) FILTER (fortnight = 0 AND is_join) AS joins_after,
       count(*) FILTER (fortnight = 0 AND NOT is_join) AS leaves_after
FROM around
GROUP BY ALL
