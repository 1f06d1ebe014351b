SELECT time_control, floor(gap / 100)::BIGINT * 100 AS gap_from, count(*) AS game_count,
       avg(CASE result WHEN '1-0' THEN 1 WHEN '0-1' THEN 0 ELSE 0.5 END) AS white_score,
       avg(1 / (1 + pow(10, -gap / 400))) AS expected_score, avg((result = '1/2-1/2')::INT) AS draw_rate,
       count(*) FILTER (result = '1-0' AND gap < 0 OR result = '0-1' AND gap > 0) AS upsets
FROM (SELECT *, white_elo::BIGINT - black_elo AS gap FROM games)
WHERE gap IS NOT NULL AND result IN ('1-0', '0-1', '1/2-1/2')
GROUP BY ALL
