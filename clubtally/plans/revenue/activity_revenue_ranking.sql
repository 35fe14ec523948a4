WITH earnings AS (
    SELECT activity_id, a.activity_name, coalesce(sum(amount_due), 0)::DECIMAL(18, 2) AS revenue
    FROM activities a LEFT JOIN charges USING (activity_id)
    GROUP BY ALL
)
SELECT *, rank() OVER (ORDER BY revenue DESC) AS revenue_rank,
       (sum(revenue) OVER (ORDER BY revenue DESC))::DOUBLE
           / nullif(sum(revenue) OVER (), 0)::DOUBLE AS cumulative_share
FROM earnings
