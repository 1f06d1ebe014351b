WITH starts AS (
    SELECT player, start,
           start > lag(start) OVER (PARTITION BY player ORDER BY start) + INTERVAL 30 MINUTE AS after_break
    FROM (SELECT DISTINCT player, game_id, start FROM feed_seats WHERE start IS NOT NULL)
)
SELECT player, min(start) AS session_start, max(start) AS last_start, count(*) AS game_count
FROM (SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY player ORDER BY start) AS sitting FROM starts)
GROUP BY player, sitting
