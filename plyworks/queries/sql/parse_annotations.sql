WITH clauses AS (
    SELECT text_id, ply,
           regexp_extract(move_comment, '\[%eval[[:space:]]+#(-?)([0-9]+)\]', ['sign', 'moves']) AS mate,
           try_cast(regexp_extract(move_comment, '\[%eval[[:space:]]+(-?[0-9]+(\.[0-9]+)?)\]', 1) AS DOUBLE) AS pawns,
           rtrim(regexp_extract(move_comment, '\[%clk[[:space:]]+([0-9:.]+)\]', 1), ':') AS clock_text,
           [try_cast(part AS DOUBLE) FOR part IN string_split(clock_text, ':')] AS clock
    FROM parse_plies
)
SELECT text_id, ply,
       CASE WHEN mate.moves <> '' THEN if(mate.sign = '-', -1, 1) * (100000 - try_cast(mate.moves AS INT))
            ELSE try_cast(floor(100 * pawns + 0.5) AS INT) END AS eval_cp,
       try_cast(floor(1000 * CASE len(clock) WHEN 1 THEN clock[1]
                                             WHEN 2 THEN clock[1] * 60 + clock[2]
                                             WHEN 3 THEN clock[1] * 3600 + clock[2] * 60 + clock[3]
                             END + 0.5) AS INT) AS clock_ms
FROM clauses
