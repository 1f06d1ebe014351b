SELECT time_control, rating_band, kind, count(*) AS game_count,
       count(*) / sum(count(*)) OVER (PARTITION BY time_control, rating_band) AS share, avg(ply_count) AS avg_ply_count
FROM game_endings GROUP BY time_control, rating_band, kind
