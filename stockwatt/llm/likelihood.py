"""Text likelihood under a subword lattice model and a word-count baseline.

The lattice model weights every segmentation of a word by the scores of an existing vocabulary and
sums them with the forward algorithm. Those scores can first be fitted to the training words by
expectation maximization (EM). The baseline uses training word counts. A third score adapts the
lattice to the corpus by using those counts as an extra whole-word path for each known word.

The count table grows with the corpus, so only the most frequent words are sent to the tasks. The
rest, which are not hot keys in the training data, are looked up with a join.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwatt.functions.arithmetic import null_to_zero
from stockwatt.llm.batches import map_rows, flat_map_slices
from stockwatt.llm.documents import sanitize_text
from stockwatt.llm.kernels.arrays import lengths_to_offsets
from stockwatt.llm.kernels.lattice import expected_piece_counts, marginal_log_probs
from stockwatt.llm.kernels.words import split_words
from stockwatt.llm.vocabulary import Vocabulary
from stockwatt.operators.joins import join_large_lookup
from stockwatt.session import materialize_as_table

END_TOKEN = ""
SMOOTHING = 0.5
# Weight of the initial probabilities during fitting, as a pseudo-count of training pieces.
PRIOR_COUNT = 1000
# Together, these two limits cap the data sent to the tasks at 11 MiB.
MAX_FREQUENT_WORDS = 2**18
MAX_FREQUENT_WORD_BYTES = 32
COUNT_SLICE_BYTES = 8 * 1024**2
LATTICE_SLICE_BYTES = 4 * 1024**2
SCORES_SCHEMA = """
    n_tokens bigint, score double, n_known bigint, base double, adapted double,
    rare array<struct<token: string, lattice: double>>
"""


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return the ``count`` per ``token``: ASCII-lowercased words and one ``END_TOKEN`` per text."""
    texts = docs.select(sanitize_text())
    partial_counts = flat_map_slices(
        _count_slice_tokens, "token string, count bigint", texts, COUNT_SLICE_BYTES
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def fit_vocabulary(
    counts: DataFrame, vocabulary: Vocabulary, n_passes: int
) -> Vocabulary:
    """Fit piece probabilities to the words from ``count_tokens`` in ``n_passes`` EM iterations.

    Each distinct word is counted once, because unseen words resemble the many rare words rather
    than the few frequent ones. Each pass collects at most one value per piece to the driver.
    """
    words = counts.filter(F.col("token") != END_TOKEN).select(
        F.concat(F.lit(" "), "token")
    )
    fitted = vocabulary
    for _ in range(n_passes):
        kernel = partial(_count_slice_pieces, fitted)
        partial_counts = flat_map_slices(
            kernel, "state bigint, uses double", words, LATTICE_SLICE_BYTES
        )
        # Sum as decimals so the result does not depend on aggregation order.
        total = F.sum(F.col("uses").cast("decimal(28,9)")).cast("double")
        sums = partial_counts.groupBy("state").agg(total.alias("uses")).toArrow()
        piece_counts = np.bincount(
            sums["state"].to_numpy(), sums["uses"].to_numpy(), vocabulary.n_states
        )
        fitted = vocabulary.reweighted(piece_counts, PRIOR_COUNT)
    return fitted


def score_likelihood(
    docs: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column,
    max_frequent_words: int = MAX_FREQUENT_WORDS,
    fit_passes: int = 0,
) -> DataFrame:
    """Score every text, training only on the rows that are not ``held_out``.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words plus the end token), ``n_known`` (tokens
    seen in training), ``train_tokens``, and three log10 probabilities: ``base_score`` from the
    smoothed counts, ``score``, the lattice's marginal over all segmentations, and
    ``adapted_score``, the Witten-Bell interpolation of the counts with the lattice. If
    ``fit_passes`` is positive, the vocabulary is first fitted with ``fit_vocabulary``; otherwise
    its scores are used as is.

    Null or empty texts contain only the end token, and long texts are not truncated. Rows with a
    null ``held_out`` are used for training. Duplicate rows are all counted and returned, regardless
    of their IDs. With no training rows, no token is known, ``base_score`` is 0 and the other two
    scores are equal. Other columns are ignored, and empty input produces empty output.
    ``max_frequent_words`` affects the query plan, not the result.
    """
    labelled = docs.select(
        "doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    counts = materialize_as_table(count_tokens(labelled.filter(~F.col("held_out"))))
    train_tokens, n_distinct = counts.agg(
        null_to_zero(F.sum("count")), F.count("*")
    ).first()

    novelty = max(n_distinct, 1)
    fitted = fit_vocabulary(counts, vocabulary, fit_passes)
    kernel = partial(
        _score_slice,
        fitted,
        _collect_frequent_tokens(counts, max_frequent_words),
        novelty,
    )
    result = map_rows(
        kernel, SCORES_SCHEMA, sanitize_text(), slice_bytes=LATTICE_SLICE_BYTES
    )
    scored = materialize_as_table(
        labelled.withColumn("result", result).select(
            "doc_id",
            "held_out",
            "result.*",
            F.monotonically_increasing_id().alias("row"),
        )
    )
    rare_tokens = scored.select("row", F.inline("rare"))
    log_prior = F.col("lattice") + math.log10(novelty)
    rare_sums = (
        join_large_lookup(rare_tokens, counts, "token", "left")
        .groupBy("row")
        .agg(
            F.count("count").alias("rare_known"),
            F.sum(F.log10(null_to_zero("count") + SMOOTHING)).alias("rare_base"),
            F.sum(
                F.coalesce(F.log10(F.col("count") + 10**log_prior), log_prior)
            ).alias("rare_adapted"),
        )
    )

    def normalize_score(name: str, total: float) -> Column:
        log_weights = F.col(name) + null_to_zero(f"rare_{name}")
        return (log_weights - F.col("n_tokens") * math.log10(total)).alias(
            f"{name}_score"
        )

    return scored.join(rare_sums, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + null_to_zero("rare_known")).alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        normalize_score("base", train_tokens + SMOOTHING * (n_distinct + 1)),
        "score",
        normalize_score("adapted", train_tokens + novelty),
    )


def _collect_frequent_tokens(counts: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` short tokens, using a power-of-two count cutoff to avoid a sort."""
    short_tokens = counts.filter(F.octet_length("token") <= MAX_FREQUENT_WORD_BYTES)
    count_bucket = F.floor(F.log2("count"))
    selected_buckets = []
    for bucket, n_tokens in sorted(
        short_tokens.groupBy(count_bucket).count().collect(), reverse=True
    ):
        limit -= n_tokens
        if limit >= 0:
            selected_buckets.append(bucket)
    return (
        short_tokens.filter(count_bucket.isin(selected_buckets))
        .toArrow()
        .combine_chunks()
    )


def _count_slice_tokens(texts: pa.Array) -> Iterator[tuple]:
    words = split_words(pc.ascii_lower(texts))
    yield words.distinct, np.bincount(words.codes)
    yield [END_TOKEN], [len(texts)]


def _count_slice_pieces(vocabulary: Vocabulary, words: pa.Array) -> Iterator[tuple]:
    piece_counts = expected_piece_counts(words, vocabulary)
    states = np.flatnonzero(piece_counts)
    yield states, piece_counts[states]


def _score_slice(
    vocabulary: Vocabulary, frequent: pa.Table, novelty: int, texts: pa.Array
) -> tuple:
    """Return lattice scores, partial sums over ``frequent`` tokens, and the rare tokens to join."""
    words = split_words(pc.ascii_lower(texts))
    space_prefixed = pc.binary_replace_slice(words.distinct, 0, 0, " ")
    marginals = np.append(
        marginal_log_probs(space_prefixed, vocabulary), vocabulary.reserved_score
    )
    tokens = words.each_followed_by(END_TOKEN)
    lattice_scores = marginals / math.log(10)

    frequent_indices = pc.index_in(tokens.distinct, frequent["token"])
    counts = frequent["count"].take(frequent_indices).fill_null(0).to_numpy()
    n_known = tokens.totals(counts > 0).astype(np.int64)
    base, adapted = (
        tokens.totals(np.log10(np.where(counts > 0, counts + prior, 1)))
        for prior in (SMOOTHING, novelty * 10**lattice_scores)
    )
    rare_codes = tokens.codes[counts[tokens.codes] == 0]
    entries = pc.make_struct(
        tokens.distinct.take(rare_codes),
        lattice_scores[rare_codes],
        field_names=["token", "lattice"],
    )
    rare = pa.ListArray.from_arrays(
        lengths_to_offsets(tokens.counts - n_known), entries
    )
    return tokens.counts, tokens.totals(lattice_scores), n_known, base, adapted, rare
