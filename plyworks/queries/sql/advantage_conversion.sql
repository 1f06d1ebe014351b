WITH colours (sign, win, loss) AS (VALUES (1, '1-0', '0-1'), (-1, '0-1', '1-0')),
leads (lead_cp) AS (VALUES (100), (300), (500), (900))
SELECT rating_band, time_control, lead_cp, count(*) AS cases, avg((result = win)::INT) AS win_rate,
       avg((result = '1/2-1/2')::INT) AS draw_rate, avg((result = loss)::INT) AS loss_rate
FROM (
    SELECT DISTINCT corpus_id, game_id, result, rating_band, time_control, win, loss, lead_cp
    FROM game_plies, colours, leads
    WHERE result IN ('1-0', '0-1', '1/2-1/2') AND sign * eval_cp::BIGINT >= lead_cp
)
GROUP BY ALL
