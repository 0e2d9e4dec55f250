-- Posts as read back from CSV: empty strings come back as null.
SELECT target, id, nullif(date, '') AS date, nullif(flag, '') AS flag,
       nullif("user", '') AS "user", nullif(text, '') AS text
FROM tweets
