SELECT activity_id, extra_fee, gold_rebate AS discount_amount,
       (extra_fee - gold_rebate)::DECIMAL(18, 2) AS gold_price
FROM priced_activities
