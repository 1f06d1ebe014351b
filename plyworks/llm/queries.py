"""Queries that run each operator with its production settings, given a Spark session and a data directory.

The directory contains the ``documents``, ``labels``, ``benchmark`` and ``pages`` tables, each as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plyworks.llm.decontamination import find_contamination
from plyworks.llm.host_reputation import ALLOW, BLOCK, UrlRule, classify_urls
from plyworks.llm.language_model import TrigramModel
from plyworks.llm.licences import scan_licences
from plyworks.llm.mixing import cyclic_weights, plan_mix
from plyworks.llm.page_differencing import extract_main_text
from plyworks.llm.page_outcomes import label_pages
from plyworks.llm.quality import score_quality
from plyworks.llm.sharding import SHARD_COLUMNS, document_size_bytes, write_shards
from plyworks.llm.simhash import find_near_duplicate_groups
from plyworks.llm.toxicity import fit_toxicity
from plyworks.runtime.folders import literal
from plyworks.runtime.workspace import new_application_dir

SOURCE_WEIGHTS = cyclic_weights(1, 2, 3)

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(literal(f"{sf_dir}/{name}.parquet"))


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether a row's ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def toxicity_training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training labels, excluding the 20% held out to evaluate the toxicity model."""
    return read_table(spark, sf_dir, "labels").filter(~in_fold(0, 5))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, sf_dir, "pages"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score, holdout flag and nearest labelled example."""
    documents = read_table(spark, sf_dir, "documents")
    scored_df = fit_toxicity(documents, toxicity_training_labels(spark, sf_dir)).score(
        documents
    )
    nearest_cols = (
        F.get("evidence", 0)[name].alias(f"nearest_{name}")
        for name in ("doc_id", "cosine")
    )
    return scored_df.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", "predicted", *nearest_cols
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked using the URL rules, falling back to host reputation."""
    pages, documents, labels = (
        read_table(spark, sf_dir, name) for name in ("pages", "documents", "labels")
    )
    return classify_urls(pages, label_pages(pages, documents, labels), URL_RULES)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the same size as the corpus."""
    plan_df = plan_mix(read_table(spark, sf_dir, "documents"), SOURCE_WEIGHTS)
    return plan_df.selectExpr(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
    )


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's best-matching licence, its word span, and the names of all matched licences."""
    return scan_licences(read_table(spark, sf_dir, "documents")).selectExpr(
        "doc_id",
        "licence",
        "dice",
        "get(matches, 0).start AS start_word",
        "get(matches, 0).end AS end_word",
        "array_join(sort_array(matches.licence), ',') AS licences",
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words in each document that overlap the benchmark, and a digest of the matched item ids."""
    contamination_df = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    digest = "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256"
    return contamination_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        digest,
        "contaminated",
    )


def document_shards(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the documents as shards and return the shard assignments read back from the files."""
    sharded_df = write_shards(
        read_table(spark, sf_dir, "documents"),
        output or new_application_dir(spark, "shards"),
    )
    return sharded_df.select(
        "doc_id", document_size_bytes().alias("n_bytes"), *SHARD_COLUMNS
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it passes the quality filter, and its probability of being good."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    scored_df = score_quality(read_table(spark, sf_dir, "documents"))
    return scored_df.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability and perplexity under a model trained on 6/7 of the corpus."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = in_fold(2, 7)
    scored_df = TrigramModel.train(documents.filter(~held_out)).score(documents)
    perplexity = F.expr("pow(10, -score / n_tokens) AS perplexity")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), *scored_df.columns[1:], perplexity
    )


QUERIES = {
    query.__name__: query
    for query in (
        page_texts,
        toxicity_scores,
        url_verdicts,
        source_mix,
        document_licences,
        benchmark_overlap,
        document_shards,
        near_duplicates,
        document_quality,
        language_model_scores,
    )
}
