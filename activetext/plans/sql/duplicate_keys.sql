-- Label keys (id, user) that occur more than once.
SELECT id, "user", count(*)::BIGINT AS n, count(DISTINCT target)::BIGINT AS n_targets
FROM tweet_labels GROUP BY id, "user" HAVING count(*) > 1
