WITH pots AS (
    SELECT activity_id, (sum(amount_due) * 100)::BIGINT AS cents FROM charges GROUP BY activity_id
), shares AS (
    SELECT professor_id, activity_id,
           (cents + count(*) OVER staff - row_number() OVER (staff ORDER BY professor_id))
               // count(*) OVER staff AS cents
    FROM known_teaching LEFT JOIN pots USING (activity_id)
    WINDOW staff AS (PARTITION BY activity_id)
)
SELECT professor_id, count(activity_id) AS n_activities,
       (coalesce(sum(cents), 0)::BIGINT * 0.01)::DECIMAL(18, 2) AS revenue_share
FROM professors LEFT JOIN shares USING (professor_id)
GROUP BY professor_id
