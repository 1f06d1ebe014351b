WITH tokenized AS (
    SELECT text_id,
           regexp_replace(regexp_replace(pgn, '\r\n?', e'\n', 'g'), '^((\[.*|[\x00-\x09\x0B-\x20]*)(\n|$))*', '')
               AS body,
           regexp_extract_all(replace(body, e'\n', ' '), '\{[^}]*\}?|[()]|[^[:space:]{()]+') AS parts
    FROM tagged_texts
), tokens AS (
    SELECT *, sum((token = '(')::INT - (token = ')')::INT) OVER (PARTITION BY text_id ORDER BY place) AS balance
    FROM (SELECT text_id, unnest(parts) AS token, generate_subscripts(parts, 1) AS place FROM tokenized)
), top_level AS (
    -- A stray closing parenthesis is ignored, so the top level is wherever the balance is at its lowest so far.
    SELECT *, nullif(regexp_extract(token, '^[0-9.]*([a-hKQRBNO][^!?]*)', 1), '') AS san FROM tokens
    QUALIFY balance = least(0, min(balance) OVER (PARTITION BY text_id ORDER BY place))
), numbered AS (
    SELECT *, (count(san) OVER (PARTITION BY text_id ORDER BY place))::INT AS ply FROM top_level
)
SELECT text_id, ply, if(ply % 2 = 1, 'white', 'black') AS side, min(san) AS san,
       regexp_replace(
           rtrim(arg_min(token, place) FILTER (starts_with(token, '{')), '}'), '^\{[\x00-\x20]*|[\x00-\x20]+$', '', 'g'
       ) AS move_comment
FROM numbered WHERE ply > 0 GROUP BY text_id, ply
