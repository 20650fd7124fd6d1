-- Last written non-delete version of every user.
SELECT id, user_level, birthday, gender, seq FROM user_info WHERE op IS DISTINCT FROM 'delete'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
