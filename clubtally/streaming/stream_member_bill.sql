SELECT member_id, n_activities, extras_due, total_due FROM bills
