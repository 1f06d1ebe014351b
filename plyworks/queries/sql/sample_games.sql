WITH units AS (
    -- Characters beyond 16 bits are two UTF-16 code units.
    SELECT *, flatten([
        if(code < 65536, [code], [55296 + (code - 65536) // 1024, 56320 + code % 1024])
        FOR code IN [unicode(letter)::BIGINT FOR letter IN regexp_extract_all(game_id, '(?s).')]
    ]) AS codes
    FROM games
), hashed AS (
    SELECT *, list_reduce([0::BIGINT] || codes, lambda state, code: (31 * state + code) % 4294967296) AS bits FROM units
)
SELECT corpus_id, game_id, result, ply_count,
       (if(bits < 2147483648, bits, bits - 4294967296) % 100000 + 100000) % 100000 / 100000 AS bucket
FROM hashed WHERE bucket < 0.15
