WITH turns AS (
    SELECT * FROM (SELECT *, 'join' AS kind FROM pairs UNION ALL BY NAME FROM enrollment_events)
    QUALIFY kind <> lag(kind, 1, 'leave') OVER (
        PARTITION BY member_id, activity_id ORDER BY changed_at NULLS FIRST, change_id)
), spells AS (
    SELECT date_trunc('month', timezone('UTC', changed_at))::DATE AS cohort_month,
           timezone('UTC', lead(changed_at) OVER (
               PARTITION BY member_id, activity_id ORDER BY changed_at, change_id)) AS ended_at
    FROM turns WHERE changed_at IS NOT NULL
    QUALIFY kind = 'join'
), followed AS (
    SELECT *, unnest(generate_series(0, date_diff('month', cohort_month, latest)))::INT
               AS months_after
    FROM spells, (SELECT timezone('UTC', max(changed_at)) AS latest FROM enrollment_changes)
)
SELECT cohort_month, months_after, count(*) AS n_started,
       count(*) FILTER (ended_at IS NULL OR ended_at >= cohort_month + to_months(months_after + 1))
           AS n_lasting,
       n_lasting / n_started AS retention
FROM followed GROUP BY cohort_month, months_after
