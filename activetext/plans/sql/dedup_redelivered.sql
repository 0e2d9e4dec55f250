-- Each topic record once.
SELECT DISTINCT msg_partition, msg_offset, topic, received_at, value FROM tweet_stream
