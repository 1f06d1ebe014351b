"""PGN export for use with other chess tools."""

from functools import partial

from pyspark.sql import DataFrame

from plyworks.runtime.folders import glob_paths, rename
from plyworks.runtime.session import run_concurrently
from plyworks.sinks.corpus_table import repartition_for_write

# Spark's text writer doesn't support custom file names, but chess tools rely on the extension.
_WRITTEN_SUFFIX = ".txt.gz"
_PGN_SUFFIX = ".pgn.gz"


def write_pgn(pgn_df: DataFrame, output_dir: str) -> None:
    """Overwrite ``output_dir`` with gzipped PGN files partitioned by corpus, with a blank line between games."""
    spark = pgn_df.sparkSession
    games = repartition_for_write(pgn_df.select("corpus_id", "pgn"), ["corpus_id"])
    writer = (
        games.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("corpus_id")
    )
    writer.text(output_dir, compression="gzip", lineSep="\n\n")
    stems = [
        path.removesuffix(_WRITTEN_SUFFIX)
        for path in glob_paths(spark, output_dir, f"*/part-*{_WRITTEN_SUFFIX}")
    ]
    run_concurrently(
        spark,
        [
            partial(rename, spark, stem + _WRITTEN_SUFFIX, stem + _PGN_SUFFIX)
            for stem in stems
        ],
    )
