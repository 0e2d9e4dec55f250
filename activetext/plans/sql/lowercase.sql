-- Text in lower case (null stays null).
SELECT id, lower(text) AS text_out FROM tweets
