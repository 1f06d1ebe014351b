WITH boards AS (
    SELECT normalized_fen, count(*) AS ply_rows,
           list_sort(regexp_extract_all(split_part(normalized_fen, ' ', 1), '[KQRBNPkqrbnp]')) AS pieces
    FROM placed_plies WHERE normalized_fen IS NOT NULL GROUP BY normalized_fen
), sides AS (
    SELECT normalized_fen, ply_rows, len(pieces)::INT AS piece_count,
           [len(list_filter(pieces, lambda piece: piece = kind)) FOR kind IN ['Q', 'R', 'B', 'N', 'P']] AS w,
           [len(list_filter(pieces, lambda piece: piece = kind)) FOR kind IN ['q', 'r', 'b', 'n', 'p']] AS b
    FROM boards
), described AS (
    SELECT *, 9 * (w[1] - b[1]) + 5 * (w[2] - b[2]) + 3 * (w[3] - b[3] + w[4] - b[4]) + w[5] - b[5] AS balance,
           concat('K', repeat('Q', w[1]), repeat('R', w[2]), repeat('B', w[3]), repeat('N', w[4]), repeat('P', w[5]))
               AS white_pieces,
           concat('K', repeat('Q', b[1]), repeat('R', b[2]), repeat('B', b[3]), repeat('N', b[4]), repeat('P', b[5]))
               AS black_pieces
    FROM sides
)
SELECT normalized_fen, ply_rows, piece_count, piece_count BETWEEN 1 AND 7 AS is_endgame, white_pieces, black_pieces,
       balance >= 0 AS stronger_is_white,
       CASE WHEN balance > 0 THEN white_pieces || 'v' || black_pieces
            WHEN balance < 0 THEN black_pieces || 'v' || white_pieces
            ELSE least(white_pieces, black_pieces) || 'v' || greatest(white_pieces, black_pieces)
       END AS material_signature
FROM described
