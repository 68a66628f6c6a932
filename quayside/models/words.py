"""Short-text classification by weighted word voting.

The model is a table with one row per word, trained by counting and applied by a join. Its
vocabulary can therefore scale with the data, unlike a dense word-by-label matrix.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    expr,
    lit,
    size,
    sort_array,
    struct,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructType

from quayside.operators.joins import materialize_and_join
from quayside.sources.scratch import materialize

# Pickle this module by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Limits on the number of votes replicated to every task, and aggregated per chunk within a task.
COPIED_VOTES, STEP_VOTES = 1 << 21, 1 << 19
NO_VOTE = -1


def compute_word_votes(training_df: DataFrame) -> DataFrame:
    """Compute the weighted label ``votes`` for each ``word`` in the training data.

    A vote is the label's share of the word's examples. It is weighted by how much those examples
    agree, so stop words contribute little, and discounted for words seen only once or twice. Votes
    are not pruned, so a word has up to one per label.
    """
    grouped = training_df.select(explode("words").alias("word"), "label").groupBy(
        "word", "label"
    )
    word_window = Window.partitionBy("word")
    share = col("share")
    n = col("n")
    return (
        grouped.count()
        .withColumn("n", F.sum("count").over(word_window))
        .withColumn("share", col("count") / n)
        .withColumn(
            "vote", share * F.sum(share * share).over(word_window) * n / (n + 1)
        )
        .groupBy("word")
        .agg(collect_list(struct("label", "vote")).alias("votes"))
    )


def rank_labels(
    training_df: DataFrame,
    texts_df: DataFrame,
    labels: DataFrame,
    key: str,
    places: int,
) -> DataFrame:
    """Return a ``ranking`` array of the top ``places`` labels for each ``key`` in ``texts_df``.

    Both inputs have a ``words`` array; ``training_df`` also has a ``label`` from the fixed set
    ``labels``. A key may have several texts. If its words vote for too few labels, the ranking is
    padded with the most frequent ones.

    A few hot words occur in many texts and vote for most labels. Their votes are replicated to
    every task to avoid shuffling them once per text. Votes for all other words are joined in.
    """
    training_df = materialize(training_df)
    texts_df = materialize(texts_df.select(key, "words"))
    label_counts_df = materialize(training_df.groupBy("label").count())
    sort_key = struct((-zeroifnull("count")).alias("cost"), "label")
    labels_by_frequency = array_compact(sort_array(collect_list(sort_key))["label"])
    all_label_counts_df = labels.toDF("label").join(label_counts_df, "label", "left")
    fallback_labels = all_label_counts_df.agg(
        F.slice(labels_by_frequency, 1, places)
    ).scalar()

    # Encode labels by their index in sorted order; null gets the index after the last label.
    names = label_counts_df.toArrow()["label"].combine_chunks().drop_null().sort()
    label_lookup = pa.table(
        {"label": names, "number": np.arange(len(names), dtype=np.int32)}
    )
    label_lookup = broadcast(training_df.sparkSession.createDataFrame(label_lookup))
    label_index = coalesce("number", lit(len(names))).alias("label")
    votes_df = materialize(
        compute_word_votes(
            training_df.join(label_lookup, "label", "left").select(label_index, "words")
        )
    )

    words_df = texts_df.select(key, explode_outer("words").alias("word"))
    hot_words_df = broadcast(
        _get_top_words_by_votes(words_df, votes_df, COPIED_VOTES // (len(names) + 1))
    )
    hot_word_votes = votes_df.join(hot_words_df, "word", "left_semi").toArrow()
    joined_df = materialize_and_join(
        words_df, votes_df.join(hot_words_df, "word", "left_anti"), ["word"]
    )
    schema = StructType([texts_df.schema[key]]).add(
        "voted", ArrayType(label_counts_df.schema["label"].dataType)
    )
    return (
        joined_df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(partial(_count_votes, key, hot_word_votes, names, places), schema)
        .select(
            key, array_union(array_compact("voted"), fallback_labels).alias("ranking")
        )
        .withColumn("ranking", F.slice("ranking", 1, places))
    )


def _get_top_words_by_votes(
    words_df: DataFrame, votes_df: DataFrame, n: int
) -> DataFrame:
    """Return the ``n`` words with the most votes across all their occurrences."""
    vote_counts_df = votes_df.select("word", size("votes").alias("width"))
    word_stats_df = vote_counts_df.join(words_df.groupBy("word").count(), "word")
    return materialize(
        word_stats_df.orderBy(expr("-count * width"), "word").limit(n).select("word")
    )


def _count_votes(
    key: str,
    copied: pa.Table,
    names: pa.Array,
    places: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum the votes in batches sorted by key and yield the top labels for each key.

    A key may span chunks, so the scores of each chunk's last key carry over to the next chunk.
    """
    hot_words, hot_votes = (copied[name].combine_chunks() for name in ("word", "votes"))
    num_labels = len(names) + 1
    chunk_size = STEP_VOTES // num_labels + 1
    pending_key = []
    pending_scores = np.zeros((0, num_labels), np.int64)
    for chunk in (
        batch.slice(offset, chunk_size)
        for batch in batches
        for offset in range(0, len(batch), chunk_size)
    ):
        keys = pa.concat_arrays([*pending_key, chunk[key]]).dictionary_encode("encode")
        row_offsets = (
            keys.indices.to_numpy()[len(pending_key) :].astype(np.int64) * num_labels
        )
        scores = np.full((len(keys.dictionary), num_labels), NO_VOTE, np.int64)
        scores[: len(pending_key)] = pending_scores
        for vote_lists in (
            chunk["votes"],
            hot_votes.take(pc.index_in(chunk["word"], hot_words)),
        ):
            label_indices, votes = (
                field.to_numpy() for field in vote_lists.flatten().flatten()
            )
            flat_indices = (
                np.repeat(
                    row_offsets, vote_lists.value_lengths().fill_null(0).to_numpy()
                )
                + label_indices
            )
            scores.ravel()[flat_indices] = np.maximum(scores.take(flat_indices), 0)
            # Sum votes as scaled integers so that ties do not depend on row order.
            np.add.at(scores.ravel(), flat_indices, (votes * 1e9).astype(np.int64))
        pending_key = [keys.dictionary[-1:]]
        pending_scores = scores[-1:]
        top_labels = _select_top_labels(scores[:-1], names, places)
        yield pa.record_batch({key: keys.dictionary[:-1], "voted": top_labels})
    if pending_key:
        yield pa.record_batch(
            {
                key: pending_key[0],
                "voted": _select_top_labels(pending_scores, names, places),
            }
        )


def _select_top_labels(scores: np.ndarray, names: pa.Array, places: int) -> pa.Array:
    """Return the top ``places`` labels for each row, padded with nulls.

    Ties go to the smallest label. Modifies ``scores`` in place.
    """
    row_indices = np.arange(len(scores))
    top_indices = np.zeros((len(scores), places), np.int64)
    scores[:, len(names)] = NO_VOTE
    for rank in range(places):
        label_indices = scores.argmax(axis=1)
        top_indices[:, rank] = np.where(
            scores[row_indices, label_indices] == NO_VOTE, NO_VOTE, label_indices
        )
        scores[row_indices, label_indices] = NO_VOTE
    top_labels = names.take(
        pa.array(top_indices.ravel(), mask=top_indices.ravel() == NO_VOTE)
    )
    return pa.ListArray.from_arrays(np.arange(len(scores) + 1) * places, top_labels)
