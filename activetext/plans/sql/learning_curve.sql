-- Best accuracy and F1 per training size, eleven smallest sizes.
WITH docs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY n_new_samples ORDER BY written_at DESC, acc DESC, f1_neg DESC NULLS LAST, f1_pos DESC, loss DESC) AS rn
                 FROM model_metrics) WHERE rn = 1
)
SELECT n_new_samples, max(acc) AS max_acc, max(f1_neg) AS max_f1_neg, max(f1_pos) AS max_f1_pos
FROM docs GROUP BY n_new_samples ORDER BY n_new_samples LIMIT 11
