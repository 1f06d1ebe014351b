WITH favourites AS (
    SELECT player, eco AS favourite_eco FROM feed_seats WHERE is_latest AND eco NOT IN ('', '?') GROUP BY player, eco
    QUALIFY row_number() OVER (PARTITION BY player ORDER BY count(*) DESC, eco) = 1
)
SELECT player, count(*) AS game_count, count(*) FILTER (result = win) AS wins,
       count(*) FILTER (result = '1/2-1/2') AS draws, count(*) FILTER (result = loss) AS losses,
       count(DISTINCT opponent) AS opponents, max(elo) AS peak_elo, favourite_eco
FROM feed_seats LEFT JOIN favourites USING (player)
WHERE is_latest GROUP BY ALL
