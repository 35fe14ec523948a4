WITH RECURSIVE named AS (
    SELECT member_id, activity_id,
           trim(regexp_replace(lower(nfc_normalize(member_name)),
                               '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), ' ') AS name_key
    FROM settled_members JOIN pairs USING (member_id)
), matches AS (
    SELECT a.member_id, b.member_id AS other
    FROM named a JOIN named b USING (name_key, activity_id)
    WHERE a.member_id <> b.member_id AND name_key <> ''
    GROUP BY ALL
    HAVING count(*) >= 2
), chains(member_id, other) AS (
    FROM matches
    UNION
    SELECT c.member_id, m.other FROM chains c JOIN matches m ON m.member_id = c.other
), people AS (
    SELECT member_id, min(other) AS survivor FROM chains GROUP BY member_id
), held AS (
    SELECT *, count(DISTINCT member_id) OVER (PARTITION BY survivor, activity_id) AS n_holders
    FROM people JOIN enrollments USING (member_id)
)
SELECT survivor AS member_id,
       list_sort(list(DISTINCT held.member_id) FILTER (held.member_id <> survivor)) AS merged_ids,
       count(*) FILTER (held.member_id <> survivor) AS n_rows_moved,
       count(DISTINCT activity_id) AS n_activities,
       count(DISTINCT activity_id) FILTER (n_holders > 1) AS n_doubled
FROM held
GROUP BY survivor
