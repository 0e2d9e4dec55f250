-- Pool size, rows queried and left for a round of 5000.
WITH pool AS (
  SELECT CASE WHEN regexp_matches(t, '^-?[0-9]+$') THEN TRY_CAST(t AS BIGINT) END AS id,
         date, flag, "user", text
  FROM (SELECT regexp_replace(id, '^[\t\n\v\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t,
               date, flag, "user", text FROM pool_tweets)
)
SELECT n AS n_pool, least(n, 5000)::BIGINT AS n_queried, (n - least(n, 5000))::BIGINT AS n_remaining,
       CASE WHEN n = 0 THEN NULL ELSE 5000.0 / n END AS factor
FROM (SELECT count(*)::BIGINT AS n FROM pool WHERE id IS NOT NULL)
