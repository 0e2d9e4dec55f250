-- Distinct labelled posts of the pool/label join on exact (id, user).
WITH pool AS (
  SELECT CASE WHEN regexp_matches(t, '^-?[0-9]+$') THEN TRY_CAST(t AS BIGINT) END AS id,
         date, flag, "user", text
  FROM (SELECT regexp_replace(id, '^[\t\n\v\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t,
               date, flag, "user", text FROM pool_tweets)
)
SELECT DISTINCT l.target, l.id, p.date, p.flag, l."user", p.text
FROM tweet_labels l JOIN pool p ON l.id = p.id AND l."user" = p."user"
