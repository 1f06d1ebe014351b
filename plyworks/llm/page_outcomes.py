"""Label crawled pages as good or bad using labelled documents and spam keywords in URLs."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks.llm.joins import look_up
from plyworks.llm.words import text_or_empty

# Keywords that indicate gambling, pharmacy, adult, advertising and spam sites when matched as whole words in a URL.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


def label_pages(
    pages: DataFrame,
    documents: DataFrame,
    labels: DataFrame,
    spam_words: Sequence[str] = SPAM_WORDS,
) -> DataFrame:
    """Return each page's ``url`` and a ``bad`` flag, which is null if unknown.

    Labels (``doc_id``, ``quality``, ``toxic``) apply to documents, so a page inherits the label of the document whose
    full text matches its article. It is bad if that document is toxic or low quality, or if its URL has a spam word.
    """
    doc_labels_df = labels.select(
        "doc_id", F.expr("int(quality) = 0 OR int(toxic) = 1 AS bad")
    )
    doc_hashes_df = documents.select(
        "doc_id", _content_hash(text_or_empty("text")).alias("content")
    )
    hash_labels_df = (
        doc_hashes_df.join(doc_labels_df, "doc_id")
        .groupBy("content")
        .agg(F.max("bad").alias("bad"))
    )
    lookup_df = hash_labels_df.withColumn(
        "bad", F.when(F.col("content") != _content_hash(F.lit("")), F.col("bad"))
    )
    article = F.substring_index(
        F.regexp_extract("html", r"(?s)<article\b[^>]*+>(.*)", 1), "</article>", 1
    )
    body = F.regexp_replace(article, r"<h1\b[^<]*+</h1>|<[^<>]*+>|&#?\w+;", "")
    page_hashes_df = pages.select("url", _content_hash(body).alias("content"))
    joined_df = look_up(
        page_hashes_df, lookup_df, F.col("url"), content=F.col("content")
    )
    spam_pattern = "|".join(map(re.escape, spam_words)) or "(?!)"
    is_spam = F.col("row.url").rlike(rf"(?i)(?<![a-z])(?:{spam_pattern})(?![a-z])")
    return joined_df.select(
        "row.url", F.when(is_spam, True).otherwise(F.col("match.bad")).alias("bad")
    )


def _content_hash(text: Column) -> Column:
    """Hash the text, ignoring whitespace and characters that are escaped in HTML."""
    return F.xxhash64(F.regexp_replace(text, r"""[\s&<>"']+""", ""))
