SELECT activity_id, activity_name, extra_fee, gold_discount, n_changes FROM current_activities
