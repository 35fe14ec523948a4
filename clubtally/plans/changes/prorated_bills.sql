WITH months AS (
    SELECT DISTINCT date_trunc('month', timezone('UTC', changed_at))::DATE AS month_start
    FROM (SELECT changed_at FROM member_changes
          UNION ALL SELECT changed_at FROM enrollment_changes
          UNION ALL SELECT changed_at FROM price_changes)
), days AS (
    SELECT month_start, timezone('UTC', month_start + to_days(day_no::INT)) AS midnight
    FROM months, generate_series(1, day(last_day(month_start))) numbers(day_no)
), day_members AS (
    SELECT month_start, midnight, member_id,
           last(if(kind = 'delete', NULL, type_id) ORDER BY changed_at NULLS FIRST, change_id)
               AS type_id
    FROM days, (FROM settled_members UNION ALL BY NAME FROM member_events)
    WHERE changed_at IS NULL OR changed_at < midnight
    GROUP BY month_start, midnight, member_id
), day_pairs AS (
    SELECT midnight, member_id, activity_id
    FROM days, (FROM pairs UNION ALL BY NAME FROM enrollment_events)
    WHERE changed_at IS NULL OR changed_at < midnight
    GROUP BY ALL
    HAVING last(coalesce(kind, 'join') ORDER BY changed_at NULLS FIRST, change_id) = 'join'
), day_prices AS (
    SELECT midnight, activity_id,
           last(extra_fee ORDER BY changed_at NULLS FIRST, change_id)
               FILTER (extra_fee IS NOT NULL) AS fee,
           last(gold_discount ORDER BY changed_at NULLS FIRST, change_id)
               FILTER (gold_discount IS NOT NULL) AS discount
    FROM days, (FROM activities UNION ALL BY NAME FROM price_events)
    WHERE changed_at IS NULL OR changed_at < midnight
    GROUP BY midnight, activity_id
    HAVING fee >= 0 AND discount BETWEEN 0 AND 1
), rates AS (
    SELECT month_start, day(last_day(month_start)) AS n_days, member_id,
           base_fee + coalesce(sum(fee - if(is_gold, round(fee * discount, 2), 0)), 0) AS rate
    FROM day_members JOIN member_types USING (type_id)
    LEFT JOIN (FROM day_pairs JOIN day_prices USING (midnight, activity_id))
        USING (midnight, member_id)
    GROUP BY month_start, midnight, member_id, base_fee
)
SELECT member_id, month_start, count(*)::INT AS billed_days,
       ((((sum(rate) * 200)::BIGINT + n_days) // (2 * n_days)) * 0.01)::DECIMAL(18, 2) AS total_due
FROM rates
GROUP BY member_id, month_start, n_days
