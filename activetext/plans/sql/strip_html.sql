-- Tags removed: shortest <...> without a line feed.
SELECT id, regexp_replace(text, '<[^\n]*?>', '', 'g') AS text_out FROM tweets
