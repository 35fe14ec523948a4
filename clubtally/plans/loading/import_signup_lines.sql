WITH split AS (
    SELECT line_id, raw_line,
           regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),){4}') AS is_well_formed,
           [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
               AS fields
    FROM signup_lines
), typed AS (
    SELECT line_id, fields, trim(fields[1], ' ') AS member_text,
           trim(fields[2], ' ') AS activity_text, trim(fields[3], ' ') AS time_text,
           try_strptime(time_text, '%Y-%m-%d %H:%M:%S') AS wall_time,
           CASE WHEN coalesce(raw_line, '') = '' THEN 'blank'
                WHEN raw_line = 'member_id,activity_id,enrolled_at,note' THEN 'header'
                WHEN NOT is_well_formed THEN 'bad_shape'
                WHEN regexp_full_match(member_text, '[0-9]{1,18}')
                     AND regexp_full_match(activity_text, '[0-9]{1,18}')
                     AND strftime(wall_time, '%Y-%m-%d %H:%M:%S') = time_text
                     AND year(wall_time) BETWEEN 1 AND 9999 THEN 'accepted'
                ELSE 'bad_value' END AS status
    FROM split
)
SELECT line_id, status,
       if(status = 'accepted', try_cast(member_text AS BIGINT), NULL) AS member_id,
       if(status = 'accepted', try_cast(activity_text AS BIGINT), NULL) AS activity_id,
       if(status = 'accepted', timezone('UTC', wall_time), NULL) AS enrolled_at,
       if(status = 'accepted', nullif(fields[4], ''), NULL) AS note
FROM typed
