-- Hashtags of the current posts by UTC day: posts, authors, share of positive posts, posts of the seven days before.
WITH parsed AS (
  SELECT msg_partition, msg_offset, topic, received_at, value,
         value IS NOT NULL AND coalesce(json_valid(value), false) AS is_json
  FROM tweet_stream
), objects AS (
  SELECT *, json_type(value) = 'OBJECT' AS is_object FROM parsed WHERE is_json
), checked AS (
  SELECT msg_partition, msg_offset, topic, received_at, value,
         CASE WHEN NOT is_object THEN 'not_json'
              WHEN coalesce(json_type(value, '$.id'), 'NULL') NOT IN ('BIGINT', 'UBIGINT')
                   OR TRY_CAST(json_extract(value, '$.id') AS BIGINT) IS NULL THEN 'bad_id' END AS reason
  FROM objects
  UNION ALL
  SELECT msg_partition, msg_offset, topic, received_at, value,
         CASE WHEN value IS NULL THEN 'null_value' ELSE 'not_json' END AS reason
  FROM parsed WHERE NOT is_json
), decoded AS (
  SELECT msg_partition, msg_offset, received_at,
         CASE WHEN json_type(value, '$.target') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.target') AS INTEGER) END AS target,
         CAST(json_extract(value, '$.id') AS BIGINT) AS id,
         CASE WHEN json_type(value, '$.date') = 'VARCHAR' THEN json_extract_string(value, '$.date') END AS date,
         CASE WHEN json_type(value, '$.flag') = 'VARCHAR' THEN json_extract_string(value, '$.flag') END AS flag,
         CASE WHEN json_type(value, '$.user') = 'VARCHAR' THEN json_extract_string(value, '$.user') END AS "user",
         CASE WHEN json_type(value, '$.text') = 'VARCHAR' THEN json_extract_string(value, '$.text') END AS text
  FROM checked WHERE reason IS NULL
), posts AS (
  SELECT id, target, date, flag, "user", text
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, msg_partition DESC, msg_offset DESC) AS rn
        FROM (SELECT DISTINCT * FROM decoded))
  WHERE rn = 1
), tags AS (
  SELECT DISTINCT id, CAST(CASE WHEN regexp_full_match(date, '[A-Z][a-z]{2} [A-Z][a-z]{2} [0-9]{2} [0-9:]{8} PDT [0-9]{4}')
                               THEN try_strptime(substr(date, 5, 16) || right(date, 4), '%b %d %H:%M:%S %Y') END + INTERVAL 7 HOUR AS DATE) AS day,
         lower(unnest(regexp_extract_all(text, '(?:^|[^\p{L}\p{M}\p{Nd}_&])#([\p{L}\p{M}\p{Nd}_]+)', 1))) AS hashtag, "user", target
  FROM posts
), daily AS (
  SELECT day, hashtag, count(*) AS posts, count(DISTINCT "user") AS authors,
         avg(CASE target WHEN 4 THEN 1.0 WHEN 0 THEN 0.0 END) AS pos_share
  FROM tags WHERE day IS NOT NULL AND regexp_matches(hashtag, '\p{L}') GROUP BY day, hashtag
)
SELECT day, hashtag, posts, authors, pos_share,
       (SELECT coalesce(sum(b.posts), 0) FROM daily b WHERE b.hashtag = d.hashtag AND b.day BETWEEN d.day - 7 AND d.day - 1) AS posts_before
FROM daily d
