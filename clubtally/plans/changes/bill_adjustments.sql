WITH new_bills AS (
    SELECT member_id,
           (base_fee + coalesce(sum(
               extra_fee - if(is_gold, round(extra_fee * gold_discount, 2), 0)), 0))::DECIMAL(18, 2)
               AS new_total
    FROM current_members JOIN member_types USING (type_id)
    LEFT JOIN (
        SELECT * FROM pair_states JOIN current_activities USING (activity_id)
        WHERE is_enrolled AND extra_fee >= 0 AND gold_discount BETWEEN 0 AND 1
    ) USING (member_id)
    GROUP BY member_id, base_fee
)
SELECT member_id, total_due AS old_total, new_total,
       (coalesce(new_total, 0) - coalesce(total_due, 0))::DECIMAL(18, 2) AS adjustment
FROM bills FULL JOIN new_bills USING (member_id)
WHERE total_due IS DISTINCT FROM new_total
