WITH RECURSIVE colleagues AS (
    SELECT DISTINCT a.professor_id AS person, b.professor_id AS colleague
    FROM known_teaching a JOIN known_teaching b USING (activity_id)
), reached(origin, professor_id) AS (
    SELECT professor_id, professor_id FROM professors
    UNION
    SELECT origin, colleague FROM reached JOIN colleagues ON person = professor_id
    WHERE origin < colleague
), teams AS (
    SELECT professor_id, min(origin) AS team_id FROM reached GROUP BY professor_id
), sizes AS (
    SELECT team_id, count(DISTINCT professor_id) AS team_size,
           count(DISTINCT activity_id) AS team_activities
    FROM teams LEFT JOIN known_teaching USING (professor_id) GROUP BY team_id
)
SELECT professor_id, team_id, team_size, team_activities FROM teams JOIN sizes USING (team_id)
