"""Queries that run each corpus operator with default settings on the full tables of a data directory.

Where an operator returns texts or token ids, these functions return their digests instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    to_json,
)

from quayside.llm.byte_pairs import decode_ids, encode_texts
from quayside.llm.corpus import in_fold, read_corpus, get_tokenizer_path
from quayside.llm.exact_dedup import find_exact_duplicates
from quayside.llm.hidden_markov import train_language_model
from quayside.llm.linear_text import TextClassifier
from quayside.llm.packing import pack_documents
from quayside.llm.quality import train_quality_classifier
from quayside.llm.simhash import find_near_duplicate_groups
from quayside.llm.spot_signatures import cluster_near_duplicates
from quayside.llm.suffix_array import remove_repeated_spans
from quayside.llm.toxicity import train_toxicity_classifier
from quayside.llm.url_templates import UrlRule, has_spam_word, classify_urls
from quayside.llm.vocabulary import read_ranks, read_tokenizer_json

# For each model: (number of folds, fold held out from training).
LANGUAGE_HOLDOUT = (5, 1)
TOXICITY_HOLDOUT = (5, 0)
QUALITY_HOLDOUT = (3, 1)

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a hidden Markov model and a unigram model."""
    docs = read_corpus(spark, data_dir)
    is_held_out = in_fold(*LANGUAGE_HOLDOUT)
    scores = train_language_model(docs.filter(~is_held_out)).score(docs)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def fingerprint_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its connected component of similar fingerprints."""
    return cluster_near_duplicates(read_corpus(spark, data_dir))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy of its text that exact deduplication keeps."""
    groups = find_exact_duplicates(read_corpus(spark, data_dir))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    tokens = read_ranks(
        get_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    return decode_ids(
        encode_texts(read_corpus(spark, data_dir), tokens), tokens
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate component."""
    groups = find_near_duplicate_groups(read_corpus(spark, data_dir))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the repeated spans and bytes removed from each document, and hash the remaining text."""
    return remove_repeated_spans(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify pages as allowed or blocked. Pages are unlabelled, so URL spam words are proxy labels."""
    return classify_urls(
        read_corpus(spark, data_dir, "pages"), URL_RULES, has_spam_word(col("url"))
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_training_pieces(read_corpus(spark, data_dir), tokenizer_dir).drop(
        "ids"
    )


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents with the default vocabulary. Each piece has its token ids and their CRC-32."""
    tokens = read_tokenizer_json(get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
    return pack_documents(docs, tokens).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability that each document is toxic."""
    docs = read_corpus(spark, data_dir)
    is_held_out = in_fold(*TOXICITY_HOLDOUT)
    labels = read_corpus(spark, data_dir, "labels")
    scores = train_toxicity_classifier(
        docs.filter(~is_held_out), labels.filter(~is_held_out)
    ).score(docs)
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability that each document is high quality."""
    docs = read_corpus(spark, data_dir)
    is_held_out = in_fold(*QUALITY_HOLDOUT)
    scores = quality_classifier(spark, data_dir).score(docs)
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def quality_classifier(spark: SparkSession, data_dir: str) -> TextClassifier:
    """Train the classifier on the labelled documents in ``data_dir``, excluding the held-out fold."""
    labels = read_corpus(spark, data_dir, "labels").filter(~in_fold(*QUALITY_HOLDOUT))
    return train_quality_classifier(read_corpus(spark, data_dir), labels)
