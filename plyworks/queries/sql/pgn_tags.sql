WITH lines AS (
    SELECT text_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT text_id, regexp_split_to_array(pgn, '\r\n|\r|\n') AS parts FROM pgn_texts)
), matched AS (
    SELECT text_id, line_no, regexp_extract(line, '^\[(\w+)[[:space:]]+"(.*)"\][[:space:]]*$', ['k', 'v']) AS tag
    FROM lines
)
SELECT text_id, tag.k AS tag_key, arg_max(tag.v, line_no) AS tag_value FROM matched WHERE tag.k <> '' GROUP BY ALL
