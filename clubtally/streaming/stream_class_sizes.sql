SELECT activity_id, count(*) FILTER (is_enrolled) AS n_members,
       count(*) FILTER (is_enrolled AND NOT in_snapshot) AS n_gained,
       count(*) FILTER (in_snapshot AND NOT is_enrolled) AS n_lost
FROM pair_states GROUP BY activity_id
