WITH RECURSIVE taken AS (
    SELECT member_id, activity_id, extra_fee
    FROM pairs JOIN activities USING (activity_id) WHERE extra_fee >= 0
), held(member_id, activity_ids, list_price) AS (
    SELECT member_id, [activity_id], extra_fee::DECIMAL(18, 2) FROM taken
    UNION ALL
    SELECT member_id, list_append(activity_ids, activity_id), list_price + extra_fee
    FROM held JOIN taken USING (member_id)
    WHERE activity_id > activity_ids[-1] AND len(activity_ids) < 5
    QUALIFY count(*) OVER (PARTITION BY activity_ids, activity_id) >= 10
)
SELECT activity_ids, len(activity_ids)::INT AS bundle_size, count(*) AS n_members, list_price
FROM held WHERE len(activity_ids) >= 3
GROUP BY ALL
