WITH new_members AS (
    FROM current_members JOIN member_types USING (type_id)
), stages(stage, step, stayers_only, tariff, prices, needs_old, needs_new) AS (
    VALUES (1, 'opening', false, 'old', 'old', true, false),
           (2, 'departures', true, 'old', 'old', true, false),
           (3, 'leaves', true, 'old', 'old', true, true),
           (4, 'type_changes', true, 'new', 'old', true, true),
           (5, 'price_changes', true, 'new', 'new', true, true),
           (6, 'joins', true, 'new', 'new', false, true),
           (7, 'new_members', false, 'new', 'new', false, true)
), tariffs AS (
    SELECT *, count(*) OVER (PARTITION BY member_id) = 2 AS stayed
    FROM (SELECT 'old' AS tariff, member_id, base_fee, is_gold FROM typed_members
          UNION ALL SELECT 'new', member_id, base_fee, is_gold FROM new_members)
), lines AS (
    SELECT stage, member_id, extra_fee, round(extra_fee * gold_discount, 2) AS rebate
    FROM (SELECT 'old' AS prices, * FROM activities
          UNION ALL BY NAME SELECT 'new' AS prices, * FROM current_activities)
    JOIN stages USING (prices) JOIN pair_states USING (activity_id)
    WHERE extra_fee >= 0 AND gold_discount BETWEEN 0 AND 1
      AND (in_snapshot OR NOT needs_old) AND (is_enrolled OR NOT needs_new)
), staged_bills AS (
    SELECT stage, member_id, base_fee + coalesce(sum(extra_fee - if(is_gold, rebate, 0)), 0) AS due
    FROM stages JOIN tariffs USING (tariff) LEFT JOIN lines USING (stage, member_id)
    WHERE stayed OR NOT stayers_only
    GROUP BY stage, member_id, base_fee
), moves AS (
    SELECT stage, member_id, sum(due) AS moved
    FROM (FROM staged_bills
          UNION ALL SELECT stage + 1, member_id, if(stage = 7, due, -due) FROM staged_bills)
    GROUP BY ALL
)
SELECT stage AS step_no, step, count(*) FILTER (moved <> 0) AS n_members,
       coalesce(sum(moved), 0)::DECIMAL(18, 2) AS amount
FROM (SELECT stage, step FROM stages UNION ALL SELECT 8, 'closing') LEFT JOIN moves USING (stage)
GROUP BY ALL
