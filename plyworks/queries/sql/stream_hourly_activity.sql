SELECT date_trunc('hour', start) AS hour_start, time_control,
       count(*) FILTER (NOT late) AS on_time_games, count(*) FILTER (late) AS late_games
FROM (
    SELECT start, time_control, min(epoch_us(received_at)) > epoch_us(start + INTERVAL 24 HOUR) AS late
    FROM feed_games WHERE start IS NOT NULL GROUP BY corpus_id, game_id, start, time_control
)
GROUP BY ALL
