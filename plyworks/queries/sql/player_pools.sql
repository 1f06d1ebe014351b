WITH RECURSIVE links AS (
    SELECT DISTINCT player, opponent FROM feed_seats
), connected AS (
    SELECT DISTINCT player, player AS member FROM links
    UNION
    SELECT connected.player, links.opponent FROM connected JOIN links ON links.player = connected.member
)
SELECT player, min(member) AS pool, count(*) AS pool_size, opponents
FROM connected JOIN (SELECT player, count(*) AS opponents FROM links GROUP BY ALL) USING (player)
GROUP BY ALL
