"""Jobs that run each operator on its full table in a corpus folder, with production settings."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwatt.llm.decontamination import find_leaks
from stockwatt.llm.documents import read_corpus_table
from stockwatt.llm.language import fit_profiles, with_language
from stockwatt.llm.likelihood import score_likelihood
from stockwatt.llm.mixing import plan_mix
from stockwatt.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from stockwatt.llm.page_text import extract_main_text
from stockwatt.llm.quality import evaluate_quality
from stockwatt.llm.repeats import remove_repeats
from stockwatt.llm.secret_scan import (
    BASE_PATTERNS,
    SECRET_KINDS,
    load_guess_estimator,
    with_secrets,
)
from stockwatt.llm.token_counts import with_token_counts
from stockwatt.llm.vocabulary import load_vocabulary

NUM_FOLDS = 5
FIT_PASSES = 4
PASSAGE_WORDS = 51
SOURCE_WEIGHTS = (1, 2, 3)


def token_counts(
    spark: SparkSession, folder: str, model_file: str | None = None
) -> DataFrame:
    """Count each document's pre-tokens and tokens, to budget a training run."""
    docs = read_corpus_table(spark, folder, "documents")
    counts = with_token_counts(docs, load_vocabulary(model_file))
    return counts.select("doc_id", "n_pre_tokens", "n_tokens")


def lattice_likelihood(
    spark: SparkSession, folder: str, model_file: str | None = None
) -> DataFrame:
    """Score each document by subword lattice and by word counts, holding out one of five folds.

    ``score`` comes from the full fitted model, and ``lattice_score`` from its subword pieces only.
    """
    docs = read_corpus_table(spark, folder, "documents")
    scored = score_likelihood(
        docs, load_vocabulary(model_file), _is_in_fold(1), fit_passes=FIT_PASSES
    )
    return scored.select(
        *scored.drop("score", "adapted_score").columns,
        F.col("adapted_score").alias("score"),
        F.col("score").alias("lattice_score"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Match documents to the benchmark items they contain, either verbatim or with edits."""
    docs = read_corpus_table(spark, folder, "documents")
    return find_leaks(docs, read_corpus_table(spark, folder, "benchmark"))


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes in repeated 400-byte substrings, and hash the remaining bytes.

    ``n_shared_words`` counts the words in passages of over 50 words that also appear in another
    document, whether or not those passages are long enough to be removed.
    """
    deduplicated = remove_repeats(
        read_corpus_table(spark, folder, "documents"), passage_words=PASSAGE_WORDS
    )
    shared_words = F.aggregate(
        "shared", F.lit(0), lambda acc, span: acc + (span.end - span.start)
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        shared_words.cast("bigint").alias("n_shared_words"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language from profiles fitted with one of five folds held out."""
    docs = read_corpus_table(spark, folder, "documents").withColumn(
        "held_out", _is_in_fold(0)
    )
    profiles = fit_profiles(docs.filter(~F.col("held_out")))
    return with_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share 80% of their word bigrams, and keep the first of each group."""
    docs = read_corpus_table(spark, folder, "documents")
    return find_near_duplicate_groups(docs, SimilarityConfig(shingle_words=2))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Check documents against the base rule and the outlier bounds of their language and source."""
    return evaluate_quality(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_signals", ",").alias("failed_signals"),
    )


def secret_spans(
    spark: SparkSession, folder: str, model_file: str | None = None
) -> DataFrame:
    """Count and locate each document's secrets, without exposing their values.

    A span covers the full match, so an assignment's span includes both its name and its value.
    """
    scanned = with_secrets(
        read_corpus_table(spark, folder, "documents"), load_guess_estimator(model_file)
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def to_sortable_span(secret: Column) -> Column:
        rank = F.array_position(F.lit(list(SECRET_KINDS)), secret.kind)
        span = F.concat_ws(":", secret.kind, secret.match_start, secret.end)
        return F.struct(
            secret.match_start.alias("start"), rank.alias("rank"), span.alias("span")
        )

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(secrets, to_sortable_span))["span"], ","
        )

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*BASE_PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        F.array_max("secrets.log10_guesses").alias("most_log10_guesses"),
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_corpus_table(spark, folder, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Plan a data mix the size of the corpus, with source weights cycling through 1, 2 and 3."""
    mix_plan = plan_mix(read_corpus_table(spark, folder, "documents"), SOURCE_WEIGHTS)
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


JOBS = (
    token_counts,
    lattice_likelihood,
    benchmark_leaks,
    repeated_substrings,
    document_languages,
    near_duplicates,
    quality_verdicts,
    secret_spans,
    page_main_text,
    source_mix,
)


def read_sql_statement(name: str) -> str:
    """Read the independent DuckDB statement ``name`` from this package's ``sql`` folder."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")


def _is_in_fold(fold: int) -> Column:
    """Return whether a document belongs to ``fold``; a null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(fold)
