WITH settled_members AS (
    SELECT * FROM (SELECT DISTINCT * FROM members)
    QUALIFY count(*) OVER (PARTITION BY member_id) = 1
), typed_members AS (
    SELECT * FROM settled_members JOIN member_types USING (type_id)
), priced_activities AS (
    SELECT *, round(extra_fee * gold_discount, 2)::DECIMAL(18, 2) AS gold_rebate
    FROM activities
    WHERE extra_fee >= 0 AND gold_discount BETWEEN 0 AND 1
), pairs AS (
    SELECT member_id, activity_id, min(enrolled_at) AS first_enrolled_at
    FROM enrollments
    WHERE member_id IS NOT NULL AND activity_id IS NOT NULL
    GROUP BY ALL
), charges AS (
    SELECT member_id, activity_id, activity_name, type_id, extra_fee, gold_rebate,
           if(is_gold, gold_rebate, 0)::DECIMAL(18, 2) AS discount_amount,
           (extra_fee - discount_amount)::DECIMAL(18, 2) AS amount_due
    FROM pairs JOIN typed_members USING (member_id) JOIN priced_activities USING (activity_id)
), bills AS (
    SELECT member_id, member_name, m.type_id, type_name, is_gold, base_fee,
           count(activity_id) AS n_activities,
           coalesce(sum(extra_fee), 0)::DECIMAL(18, 2) AS extras_gross,
           coalesce(sum(discount_amount), 0)::DECIMAL(18, 2) AS discount_total,
           coalesce(sum(amount_due), 0)::DECIMAL(18, 2) AS extras_due,
           (base_fee + coalesce(sum(amount_due), 0))::DECIMAL(18, 2) AS total_due
    FROM typed_members m LEFT JOIN charges USING (member_id)
    GROUP BY member_id, member_name, m.type_id, type_name, is_gold, base_fee
), valid_slots AS (
    SELECT * FROM timetable
    WHERE iso_weekday BETWEEN 1 AND 7
      AND 0 <= start_minute AND start_minute < end_minute AND end_minute <= 1440
), teaching AS (
    SELECT DISTINCT * FROM teaches WHERE professor_id IS NOT NULL AND activity_id IS NOT NULL
), known_teaching AS (
    SELECT * FROM teaching
    SEMI JOIN professors USING (professor_id) SEMI JOIN activities USING (activity_id)
), member_events AS (
    SELECT DISTINCT * FROM member_changes WHERE kind IN ('insert', 'update', 'delete')
), enrollment_events AS (
    SELECT DISTINCT * FROM enrollment_changes WHERE kind IN ('join', 'leave')
), price_events AS (
    SELECT DISTINCT * FROM price_changes SEMI JOIN activities USING (activity_id)
    WHERE coalesce(extra_fee, 0) >= 0 AND coalesce(gold_discount, 0) BETWEEN 0 AND 1
), current_members AS (
    SELECT member_id, member_name, type_id, NULL::BIGINT AS last_change_id
    FROM settled_members ANTI JOIN member_events USING (member_id)
    UNION ALL
    SELECT member_id, member_name, type_id, change_id FROM member_events
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY changed_at DESC, change_id DESC) = 1
        AND kind <> 'delete'
), pair_states AS (
    SELECT member_id, activity_id, p.member_id IS NOT NULL AS in_snapshot,
           coalesce(kind, 'join') = 'join' AS is_enrolled, change_id AS last_change_id
    FROM pairs p FULL JOIN (
        SELECT * FROM enrollment_events
        QUALIFY row_number() OVER (
            PARTITION BY member_id, activity_id ORDER BY changed_at DESC, change_id DESC) = 1
    ) USING (member_id, activity_id)
), current_activities AS (
    SELECT activity_id, activity_name,
           coalesce(last(c.extra_fee ORDER BY changed_at, change_id)
                    FILTER (c.extra_fee IS NOT NULL), a.extra_fee) AS extra_fee,
           coalesce(last(c.gold_discount ORDER BY changed_at, change_id)
                    FILTER (c.gold_discount IS NOT NULL), a.gold_discount) AS gold_discount,
           count(change_id) AS n_changes
    FROM activities a LEFT JOIN price_events c USING (activity_id)
    GROUP BY activity_id, activity_name, a.extra_fee, a.gold_discount
), dated_signups AS (
    SELECT DISTINCT member_id, activity_id, enrolled_at FROM enrollments
    WHERE member_id IS NOT NULL AND activity_id IS NOT NULL AND enrolled_at IS NOT NULL
), snapshot_cells AS (
    SELECT 'member_types' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM member_types)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'members', * FROM (SELECT COLUMNS(*)::VARCHAR FROM members)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'activities', * FROM (SELECT COLUMNS(*)::VARCHAR FROM activities)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'rooms', * FROM (SELECT COLUMNS(*)::VARCHAR FROM rooms)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'timetable', * FROM (SELECT COLUMNS(*)::VARCHAR FROM timetable)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'professors', * FROM (SELECT COLUMNS(*)::VARCHAR FROM professors)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'teaches', * FROM (SELECT COLUMNS(*)::VARCHAR FROM teaches)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'enrollments', * FROM (SELECT COLUMNS(*)::VARCHAR FROM enrollments)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
