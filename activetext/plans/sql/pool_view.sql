-- Labelled posts without the label column.
SELECT id, date, flag, "user", text FROM tweets
