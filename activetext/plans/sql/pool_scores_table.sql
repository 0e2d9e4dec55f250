-- Pool posts with the latest valid score of each id.
WITH pool AS (
  SELECT CASE WHEN regexp_matches(t, '^-?[0-9]+$') THEN TRY_CAST(t AS BIGINT) END AS id,
         date, flag, "user", text
  FROM (SELECT regexp_replace(id, '^[\t\n\v\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\v\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t,
               date, flag, "user", text FROM pool_tweets)
), current AS (
  SELECT id, n_new_samples, p_pos
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY scored_at DESC, n_new_samples DESC, p_pos DESC) AS rn
        FROM pool_scores WHERE p_pos BETWEEN 0 AND 1)
  WHERE rn = 1
)
SELECT p.id, p.date, p.flag, p."user", p.text, c.n_new_samples, c.p_pos, 1 - greatest(c.p_pos, 1 - c.p_pos) AS u
FROM pool p LEFT JOIN current c ON p.id = c.id
WHERE p.id IS NOT NULL
