WITH last AS (
    SELECT n_new_samples, id, p_pos FROM pool_scores WHERE p_pos BETWEEN 0 AND 1
    QUALIFY row_number() OVER (PARTITION BY n_new_samples, id ORDER BY scored_at DESC, p_pos DESC) = 1
), known AS (
    SELECT id, min(target) AS label FROM tweet_labels GROUP BY id HAVING min(target) = max(target) AND min(target) IN (0, 4)
), scored AS (
    SELECT n_new_samples, id, p_pos, label, CASE WHEN label = 4 THEN p_pos ELSE 1 - p_pos END AS p_true
    FROM last LEFT JOIN known USING (id)
), quality AS (
    SELECT n_new_samples, count(*) AS n_scored, count(label) AS n_labelled,
        avg(((p_pos > 0.5) = (label = 4))::INT) AS acc,
        avg(-ln(least(greatest(p_true, 2.220446049250313e-16), 1 - 2.220446049250313e-16))) FILTER (label IS NOT NULL) AS loss
    FROM scored GROUP BY n_new_samples
), pairs AS (
    SELECT a.n_new_samples, avg(CASE WHEN a.p_pos > b.p_pos THEN 1.0 WHEN a.p_pos = b.p_pos THEN 0.5 ELSE 0.0 END) AS auc
    FROM scored a JOIN scored b ON a.n_new_samples = b.n_new_samples AND a.label = 4 AND b.label = 0 GROUP BY a.n_new_samples
)
SELECT n_new_samples, coalesce(n_scored, 0) AS n_scored, coalesce(n_labelled, 0) AS n_labelled, acc, loss, auc
FROM (SELECT DISTINCT n_new_samples FROM pool_scores) LEFT JOIN quality USING (n_new_samples) LEFT JOIN pairs USING (n_new_samples)
