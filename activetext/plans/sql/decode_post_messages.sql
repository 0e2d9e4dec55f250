-- Valid topic records decoded into typed posts (copies kept).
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
)
SELECT msg_partition, msg_offset, received_at, target, id, date, flag, "user", text FROM decoded
