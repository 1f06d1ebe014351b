-- Both players' views of every parsed text that names two different, known players.
SELECT * FROM (
    SELECT *, white AS player, black AS opponent, white_elo AS elo, '1-0' AS win, '0-1' AS loss FROM feed_games
    UNION ALL
    SELECT *, black, white, black_elo, '0-1', '1-0' FROM feed_games
)
WHERE white NOT IN ('', '?') AND black NOT IN ('', '?') AND white <> black
