-- ASCII punctuation deleted.
SELECT id, regexp_replace(text, '[!-/:-@\[-`{-~]', '', 'g') AS text_out FROM tweets
