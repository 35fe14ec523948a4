SELECT type_id, count(*) AS n_bills, count(DISTINCT member_id) AS n_members,
       sum(total_due)::DECIMAL(18, 2) AS total_due
FROM bills GROUP BY type_id
