WITH baskets AS (
    SELECT member_id, list(activity_id ORDER BY popularity, activity_id) AS items
    FROM (SELECT *, count(*) OVER (PARTITION BY activity_id) AS popularity FROM pairs)
    GROUP BY member_id HAVING count(*) >= 5
), rarer_halves AS (
    SELECT member_id, unnest(items[:len(items) // 2 + 1]) AS activity_id FROM baskets
), candidates AS (
    SELECT DISTINCT a.member_id AS member_a, b.member_id AS member_b
    FROM rarer_halves a JOIN rarer_halves b USING (activity_id)
    WHERE a.member_id < b.member_id
)
SELECT member_a, member_b, len(list_intersect(a.items, b.items)) AS n_shared,
       len(a.items) + len(b.items) - n_shared AS n_either
FROM candidates JOIN baskets a ON a.member_id = member_a JOIN baskets b ON b.member_id = member_b
WHERE 5 * n_shared >= 4 * n_either
