WITH leads AS (
    SELECT corpus_id, game_id, if(result = '1-0', 'white', 'black') AS winner, ply, side, san,
           if(result = '1-0', 1, -1) * eval_cp::BIGINT AS lead_cp
    FROM game_plies WHERE result IN ('1-0', '0-1') AND eval_cp IS NOT NULL
), held AS (
    SELECT *, min(lead_cp) OVER (PARTITION BY corpus_id, game_id) AS worst_lead_cp FROM leads
    QUALIFY min(lead_cp) OVER (PARTITION BY corpus_id, game_id ORDER BY ply DESC) >= 300
)
SELECT * FROM held QUALIFY ply = min(ply) OVER (PARTITION BY corpus_id, game_id)
