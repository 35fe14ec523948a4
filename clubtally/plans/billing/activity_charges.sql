SELECT member_id, activity_id, extra_fee, discount_amount, amount_due FROM charges
