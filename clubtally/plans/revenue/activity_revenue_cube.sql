SELECT activity_id, type_id, count(*) AS n_charges, count(DISTINCT member_id) AS n_members,
       sum(extra_fee)::DECIMAL(18, 2) AS extras_gross,
       sum(discount_amount)::DECIMAL(18, 2) AS discount_total,
       sum(amount_due)::DECIMAL(18, 2) AS extras_due
FROM charges
GROUP BY CUBE (activity_id, type_id)
HAVING count(*) > 0
