"""From raw documents to training shards: drop toxic, duplicated and benchmark text, mix the sources, and shard.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages except
the last preserve the input columns. Documents upsampled during mixing keep their original id. See each stage's
underlying operator for how it handles null, empty and duplicate rows.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from plyworks.llm.decontamination import drop_contaminated
from plyworks.llm.mixing import mix_sources
from plyworks.llm.queries import SOURCE_WEIGHTS, read_table, toxicity_training_labels
from plyworks.llm.sharding import write_shards
from plyworks.llm.simhash import drop_near_duplicates
from plyworks.llm.toxicity import fit_toxicity
from plyworks.runtime.folders import exists
from plyworks.runtime.session import build_session
from plyworks.runtime.workspace import IterationState, new_application_dir


def detoxify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose nearest labelled neighbours are toxic. Null and empty texts have none and are kept."""
    return fit_toxicity(docs, toxicity_training_labels(spark, sf_dir)).drop_toxic(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group. Null and empty texts form one group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item. Keep empty texts."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample so that each source's share of words matches its weight, including the null source."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def shard(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write size-limited shards and return the rows with their shard assignments. Upsampled copies share a shard."""
    return write_shards(docs, output or new_application_dir(spark, "shards"))


STAGES = [
    ("toxicity", detoxify),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output before the next reads it.

    A stage's materialized input is deleted once its output is complete, so at most two copies of the corpus exist.
    Shards are written to ``output``, which must not exist. If omitted, they last only for the application's lifetime.
    """
    if output and exists(spark, output):
        raise FileExistsError(f"{output} exists already")
    docs = read_table(spark, sf_dir, "documents")
    state = IterationState()
    for _, stage in STAGES[:-1]:
        docs = state.advance(stage(spark, docs, sf_dir))
    return shard(spark, docs, sf_dir, output)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables", required=True, help="the folder of documents, labels and benchmark"
    )
    parser.add_argument("--output", required=True, help="a new folder for the shards")
    args = parser.parse_args(argv)
    run(build_session("plyworks-corpus-pipeline"), args.tables, args.output)


if __name__ == "__main__":
    main()
