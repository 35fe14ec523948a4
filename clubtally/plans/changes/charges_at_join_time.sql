WITH joins AS (
    SELECT * FROM enrollment_events WHERE kind = 'join'
), types AS (
    SELECT j.change_id,
           CASE WHEN e.kind IS NULL THEN s.type_id
                WHEN e.kind <> 'delete' THEN e.type_id END AS type_id
    FROM joins j
    LEFT JOIN settled_members s ON s.member_id = j.member_id
    LEFT JOIN member_events e ON e.member_id = j.member_id AND e.changed_at <= j.changed_at
    QUALIFY row_number() OVER (
        PARTITION BY j.change_id ORDER BY e.changed_at DESC, e.change_id DESC) = 1
), prices AS (
    SELECT j.change_id,
           coalesce(last(e.extra_fee ORDER BY e.changed_at, e.change_id)
                    FILTER (e.extra_fee IS NOT NULL), a.extra_fee) AS extra_fee,
           coalesce(last(e.gold_discount ORDER BY e.changed_at, e.change_id)
                    FILTER (e.gold_discount IS NOT NULL), a.gold_discount) AS gold_discount
    FROM joins j
    LEFT JOIN activities a ON a.activity_id = j.activity_id
    LEFT JOIN price_events e ON e.activity_id = j.activity_id AND e.changed_at <= j.changed_at
    GROUP BY j.change_id, a.extra_fee, a.gold_discount
)
SELECT change_id, member_id, activity_id, type_id, extra_fee, gold_discount,
       CASE WHEN is_gold IS NOT NULL AND extra_fee >= 0 AND gold_discount BETWEEN 0 AND 1
            THEN extra_fee - if(is_gold, round(extra_fee * gold_discount, 2), 0)
       END::DECIMAL(18, 2) AS amount_due
FROM joins JOIN types USING (change_id) JOIN prices USING (change_id)
LEFT JOIN member_types USING (type_id)
