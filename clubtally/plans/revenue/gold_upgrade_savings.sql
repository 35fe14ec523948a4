WITH gold AS (
    SELECT * FROM member_types WHERE is_gold ORDER BY base_fee, type_id LIMIT 1
), gold_extras AS (
    SELECT member_id, sum(extra_fee - gold_rebate) AS extras FROM charges GROUP BY member_id
)
SELECT member_id, b.type_id, gold.type_id AS gold_type_id, total_due AS current_total,
       (gold.base_fee + coalesce(extras, 0))::DECIMAL(18, 2) AS gold_total,
       (current_total - gold_total)::DECIMAL(18, 2) AS saving
FROM gold, bills b LEFT JOIN gold_extras USING (member_id)
WHERE NOT b.is_gold AND saving > 0
