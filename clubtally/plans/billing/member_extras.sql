SELECT member_id, n_activities, extras_gross, discount_total, extras_due
FROM bills WHERE n_activities > 0
