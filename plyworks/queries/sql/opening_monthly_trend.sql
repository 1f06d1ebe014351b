WITH dated AS (
    SELECT *, try_cast(year_month[1:4] AS INT) * 12 + try_cast(year_month[6:7] AS INT) AS number
    FROM games WHERE eco <> '' AND regexp_full_match(year_month, '[0-9]{4}-(0[1-9]|1[0-2])')
), own AS (
    SELECT eco, year_month, number, count(*) AS game_count, avg((result = '1-0')::INT) AS white_win_rate
    FROM dated GROUP BY ALL
)
SELECT own.eco, own.year_month, own.game_count,
       avg((dated.eco = own.eco)::INT) FILTER (dated.number = own.number) AS share,
       own.white_win_rate,
       avg((dated.eco = own.eco)::INT) FILTER (dated.number = own.number - 1) AS previous_share,
       avg((dated.eco = own.eco)::INT) AS share_3m
FROM own JOIN dated ON dated.number BETWEEN own.number - 2 AND own.number
GROUP BY own.eco, own.year_month, own.game_count, own.white_win_rate
