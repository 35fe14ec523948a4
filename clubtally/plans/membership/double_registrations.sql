WITH named AS (
    SELECT member_id, activity_id,
           trim(regexp_replace(lower(nfc_normalize(member_name)),
                               '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), ' ') AS name_key
    FROM settled_members JOIN pairs USING (member_id)
)
SELECT a.member_id AS member_a, b.member_id AS member_b, name_key, count(*) AS n_shared
FROM named a JOIN named b USING (name_key, activity_id)
WHERE a.member_id < b.member_id AND name_key <> ''
GROUP BY ALL
HAVING count(*) >= 2
