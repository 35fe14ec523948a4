SELECT activity_id, activity_name, extra_fee, gold_discount FROM priced_activities
