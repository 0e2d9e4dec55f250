-- Latest metrics write per training size.
SELECT n_new_samples, acc, f1_neg, f1_pos, loss, written_at
FROM (SELECT *, row_number() OVER (PARTITION BY n_new_samples ORDER BY written_at DESC, acc DESC, f1_neg DESC NULLS LAST, f1_pos DESC, loss DESC) AS rn
      FROM model_metrics)
WHERE rn = 1
