WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY type_id ORDER BY total_due) AS place,
           count(*) OVER (PARTITION BY type_id) AS n
    FROM (FROM bills UNION ALL SELECT * REPLACE (NULL AS type_id) FROM bills)
)
SELECT t.type_id, t.type_name, count(member_id) AS n_bills,
       count(*) FILTER (n_activities = 0) AS n_without_activities,
       coalesce(sum(base_fee), 0)::DECIMAL(18, 2) AS base_total,
       coalesce(sum(extras_due), 0)::DECIMAL(18, 2) AS extras_total,
       coalesce(sum(b.total_due), 0)::DECIMAL(18, 2) AS total_due,
       max(b.total_due) FILTER (place = (n + 1) // 2) AS median_due,
       max(b.total_due) FILTER (place = (95 * n + 99) // 100) AS p95_due
FROM (SELECT type_id, type_name FROM member_types UNION ALL SELECT NULL, NULL) t
LEFT JOIN placed b ON b.type_id IS NOT DISTINCT FROM t.type_id
GROUP BY t.type_id, t.type_name
