WITH headers AS (
    SELECT *, regexp_split_to_array(rtrim(coalesce(tags['UTCDate'], tags['Date']), '.-/'), '[./-]') AS day
    FROM tagged_texts
)
SELECT text_id, corpus_id,
       coalesce(
           list_filter(string_split(tags['Site'], '/'), lambda piece: piece <> '')[-1],
           tags['GameId'],
           md5(array_to_string(list_sort([tag.key || '=' || tag.value FOR tag IN map_entries(tags)]), e'\n'))
       ) AS game_id,
       coalesce(tags['Result'], '*') AS result, coalesce(tags['ECO'], '') AS eco,
       coalesce(tags['Opening'], '') AS opening_name, white_elo, black_elo, time_control,
       coalesce(tags['Termination'], '') AS termination, coalesce(moves, 0) AS ply_count,
       if(regexp_full_match(day[1], '[0-9]{4}') AND regexp_full_match(day[2], '[0-9]*'),
          day[1] || '-' || day[2], 'unknown') AS year_month,
       rating_band
FROM headers
JOIN classify_games USING (text_id)
LEFT JOIN (SELECT text_id, count(*)::INT AS moves FROM parse_plies GROUP BY ALL) USING (text_id)
