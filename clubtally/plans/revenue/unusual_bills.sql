WITH quartiles AS (
    SELECT type_id, list(total_due ORDER BY total_due)[(count(*) + 3) // 4] AS q1,
           list(total_due ORDER BY total_due)[(3 * count(*) + 3) // 4] AS q3
    FROM bills GROUP BY type_id
)
SELECT member_id, type_id, n_activities, total_due,
       (q3 + 3 * (q3 - q1))::DECIMAL(18, 2) AS upper_fence
FROM bills JOIN quartiles USING (type_id)
WHERE total_due > upper_fence
