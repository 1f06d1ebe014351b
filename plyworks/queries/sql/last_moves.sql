SELECT game_id, corpus_id, san AS last_san FROM plies
QUALIFY row_number() OVER (PARTITION BY corpus_id, game_id ORDER BY ply DESC, san DESC) = 1
