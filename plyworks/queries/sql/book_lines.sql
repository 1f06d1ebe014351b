-- The first 13 plies of each sound game, as far as none is missing, with the moves up to and before each.
SELECT *, string_agg(san, ' ') OVER so_far AS line,
       coalesce(string_agg(san, ' ') OVER (so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), '') AS parent_line
FROM sound_plies WHERE ply BETWEEN 1 AND 13
WINDOW so_far AS (PARTITION BY corpus_id, game_id ORDER BY ply)
QUALIFY row_number() OVER so_far = ply
