SELECT user_id, COUNT(*) AS count FROM web_log GROUP BY user_id ORDER BY count DESC, user_id ASC NULLS LAST
