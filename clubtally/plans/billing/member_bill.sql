SELECT member_id, member_name, type_name, base_fee,
       n_activities, extras_gross, discount_total, extras_due, total_due
FROM bills
