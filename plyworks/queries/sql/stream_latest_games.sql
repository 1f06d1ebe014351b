SELECT corpus_id, game_id, result, eco, opening_name, white_elo, black_elo, time_control, termination, ply_count,
       year_month, rating_band, text_id, deliveries
FROM feed_games WHERE is_latest
