WITH months AS (
    SELECT DISTINCT date_trunc('month', timezone('UTC', changed_at))::DATE AS month_start,
           timezone('UTC', month_start + INTERVAL 1 MONTH) AS month_end
    FROM (SELECT changed_at FROM member_changes
          UNION ALL SELECT changed_at FROM enrollment_changes
          UNION ALL SELECT changed_at FROM price_changes)
), month_members AS (
    SELECT month_start, member_id,
           last(if(kind = 'delete', NULL, type_id) ORDER BY changed_at NULLS FIRST, change_id)
               AS type_id
    FROM months, (FROM settled_members UNION ALL BY NAME FROM member_events)
    WHERE changed_at IS NULL OR changed_at < month_end
    GROUP BY month_start, member_id
), month_pairs AS (
    SELECT month_start, member_id, activity_id
    FROM months, (FROM pairs UNION ALL BY NAME FROM enrollment_events)
    WHERE changed_at IS NULL OR changed_at < month_end
    GROUP BY ALL
    HAVING last(coalesce(kind, 'join') ORDER BY changed_at NULLS FIRST, change_id) = 'join'
), month_prices AS (
    SELECT month_start, activity_id,
           last(extra_fee ORDER BY changed_at NULLS FIRST, change_id)
               FILTER (extra_fee IS NOT NULL) AS fee,
           last(gold_discount ORDER BY changed_at NULLS FIRST, change_id)
               FILTER (gold_discount IS NOT NULL) AS discount
    FROM months, (FROM activities UNION ALL BY NAME FROM price_events)
    WHERE changed_at IS NULL OR changed_at < month_end
    GROUP BY month_start, activity_id
    HAVING fee >= 0 AND discount BETWEEN 0 AND 1
), month_bills AS (
    SELECT month_start, member_id,
           base_fee + coalesce(sum(fee - if(is_gold, round(fee * discount, 2), 0)), 0) AS due
    FROM month_members JOIN member_types USING (type_id)
    LEFT JOIN (FROM month_pairs JOIN month_prices USING (month_start, activity_id))
        USING (month_start, member_id)
    GROUP BY month_start, member_id, base_fee
)
SELECT month_start, count(member_id) AS n_bills, coalesce(sum(due), 0)::DECIMAL(18, 2) AS total_due
FROM months LEFT JOIN month_bills USING (month_start)
GROUP BY month_start
