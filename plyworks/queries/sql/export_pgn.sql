SELECT corpus_id, game_id,
       concat_ws(e'\n',
           '[Event "' || corpus_id || '"]', '[GameId "' || game_id || '"]', '[Result "' || result || '"]',
           '[WhiteElo "' || white_elo || '"]', '[BlackElo "' || black_elo || '"]', '[ECO "' || eco || '"]',
           '[Opening "' || opening_name || '"]', '[Termination "' || termination || '"]', '',
           string_agg(if(ply % 2 = 0, san, (ply::BIGINT + 1) // 2 || '. ' || san), ' ' ORDER BY ply) || ' ' || result
       ) AS pgn
FROM game_plies
GROUP BY corpus_id, game_id, result, white_elo, black_elo, eco, opening_name, termination
