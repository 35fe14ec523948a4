SELECT professor_id, professor_name, activity_id, activity_name
FROM professors LEFT JOIN (FROM teaching JOIN activities USING (activity_id)) USING (professor_id)
