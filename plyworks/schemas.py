"""Explicit schemas for the jobs' input and output tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()

# Composite key of a game. game_id comes first because Spark sorts fastest on a high-cardinality leading column.
GAME_KEY = ["game_id", "corpus_id"]


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of the base schemas followed by the given nullable columns."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


GAMES = schema(
    corpus_id=STRING,
    game_id=STRING,
    result=STRING,
    eco=STRING,
    opening_name=STRING,
    white_elo=INT,
    black_elo=INT,
    time_control=STRING,
    termination=STRING,
    ply_count=INT,
    year_month=STRING,
    rating_band=STRING,
)

# Ingestion also stores the game date, which reads as null from tables written without that column.
DATED_GAMES = schema(GAMES, game_date=STRING)

PLIES = schema(
    corpus_id=STRING,
    game_id=STRING,
    ply=INT,
    side=STRING,
    san=STRING,
    uci=STRING,
    fen_before=STRING,
    eval_cp=INT,
    clock_ms=INT,
)

PGN_FILES = schema(
    file_id=LONG,
    corpus_id=STRING,
    object_key=STRING,
    received_at=TIMESTAMP,
    payload=BINARY,
)

PGN_TEXTS = schema(text_id=LONG, corpus_id=STRING, received_at=TIMESTAMP, pgn=STRING)

BROKEN_FILES = schema(corpus_id=STRING, path=STRING, error=STRING)

CORPORA = schema(
    corpus_id=STRING,
    source_type=STRING,
    dump_month=STRING,
    rating_band=STRING,
    time_control=STRING,
    date_from=STRING,
    date_to=STRING,
    sample_rate=DOUBLE,
    replay=BOOLEAN,
)

ANALYSIS_REQUESTS = schema(
    request_id=LONG,
    job_id=STRING,
    corpus_id=STRING,
    jobs=STRING,
    book_plies=INT,
    min_reach=INT,
    min_support=INT,
)

JOB_RUNS = schema(
    job_id=STRING,
    corpus_id=STRING,
    job_type=STRING,
    status=STRING,
    spark_application=STRING,
    started_at_ms=LONG,
    finished_at_ms=LONG,
    error_text=STRING,
)

INPUT_TABLES = {
    "pgn_files": PGN_FILES,
    "pgn_texts": PGN_TEXTS,
    "games": GAMES,
    "plies": PLIES,
    "corpora": CORPORA,
    "analysis_requests": ANALYSIS_REQUESTS,
    "job_runs": JOB_RUNS,
}

RESULT_TALLIES = schema(white_wins=LONG, black_wins=LONG, draws=LONG)

RESULT_RATES = schema(white_win_rate=DOUBLE, black_win_rate=DOUBLE, draw_rate=DOUBLE)

OPENINGS = schema(
    schema(corpus_id=STRING, eco=STRING, opening_name=STRING, game_count=LONG),
    RESULT_RATES,
)

ENDGAMES = schema(
    corpus_id=STRING,
    material_signature=STRING,
    frequency=LONG,
    stronger_side_win_rate=DOUBLE,
    draw_rate=DOUBLE,
    stronger_side_loss_rate=DOUBLE,
)

POSITIONS = schema(
    schema(corpus_id=STRING, normalized_fen=STRING, reach_count=LONG), RESULT_RATES
)

TRICKY = schema(
    corpus_id=STRING,
    normalized_fen=STRING,
    support=LONG,
    avg_centipawn_loss=DOUBLE,
    blunder_probability=DOUBLE,
    avg_think_time_ms=DOUBLE,
)

CATEGORY_COUNTS = ArrayType(schema(key=STRING, game_count=LONG))

SUMMARY = schema(
    corpus_id=STRING,
    total_games=LONG,
    date_from=STRING,
    date_to=STRING,
    draw_rate=DOUBLE,
    avg_ply_count=DOUBLE,
    rating_distribution=CATEGORY_COUNTS,
    termination_mix=CATEGORY_COUNTS,
    first_moves=CATEGORY_COUNTS,
)
