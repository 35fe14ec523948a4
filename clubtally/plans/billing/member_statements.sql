WITH lines AS (
    SELECT member_id,
           list(struct_pack(activity_id, activity_name, amount_due) ORDER BY activity_id) AS items
    FROM charges GROUP BY member_id
)
SELECT member_id, row_number() OVER (ORDER BY member_id) AS statement_no, member_name, base_fee,
       coalesce(items, []) AS charge_lines, total_due
FROM bills LEFT JOIN lines USING (member_id)
