-- Every post with the first failing rule (null id, null user, label not 0 or 4).
SELECT target, id, date, flag, "user", text, reason IS NULL AS ok, reason
FROM (SELECT *, CASE WHEN id IS NULL THEN 'null_id' WHEN "user" IS NULL THEN 'null_user'
                     WHEN target IS NULL OR target NOT IN (0, 4) THEN 'bad_target' END AS reason
      FROM tweets)
