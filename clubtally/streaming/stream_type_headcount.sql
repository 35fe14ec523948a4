SELECT type_id, count(member_id) AS n_members,
       (count(member_id) * base_fee)::DECIMAL(18, 2) AS base_income
FROM member_types LEFT JOIN current_members USING (type_id)
GROUP BY type_id, base_fee
