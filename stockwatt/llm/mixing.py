"""Mix sources to target weights with systematic sampling, using only DataFrame functions.

Within a source, every document has the same expected number of copies. These are accumulated in a
deterministic order from a single random offset, and a document is sampled once for each integer
boundary it moves the running sum across. The sampled count is therefore the floor or ceiling of the
expected count, both per document and for any contiguous range of documents. Sorting by size bounds
the gap between a source's sampled and target word counts by the size of its largest document.

Running sums are range-partitioned with carried offsets, so no single task processes all of a
dominant source, millions of small sources, or a heavily duplicated row.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwatt.functions.arithmetic import null_to_zero
from stockwatt.llm.documents import document_key, pack_columns
from stockwatt.operators.joins import join_large_lookup
from stockwatt.operators.ordered import with_running_sums
from stockwatt.session import materialize, materialize_as_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_COPIES = 3
# Decimal sums are exact, so reruns and repartitioning cannot shift a document across an integer boundary.
SHARE_TYPE = "decimal(18,12)"
ROW_KEY = ["doc", "group"]

Weights = Mapping[str, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each row to include in the mix.

    ``weights`` is either a mapping from source to weight, where unlisted sources get 0, or a
    sequence assigned round-robin to the sources sorted by code point, nulls last. The total word
    budget is ``scale`` times the corpus word count. Each source's target is capped at ``max_copies``
    times its own word count, and the excess is redistributed to the other sources by weight.

    Each output row has ``doc_id``, ``source``, its ``size`` in words, ``source_size``, the source's
    ``target``, ``copies`` and the sampled word count ``taken``. Null or empty texts have size 0 and
    are never sampled; long texts are not truncated. Ties on size are broken by a hash of id, text
    and ``seed``, so results are reproducible. Duplicate rows are all included, regardless of id.
    Other columns are ignored, and empty input returns no rows.
    """
    return _allocate_copies(docs, weights, scale, max_copies, seed).select(
        F.col("doc.id").alias("doc_id"),
        "group.source",
        "size",
        "source_size",
        "target",
        "copies",
        (F.col("copies") * F.col("size")).alias("taken"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row according to ``plan_mix``, adding a 1-based ``copy`` index.

    Rows with the same id, text and source share their planned copies round-robin. All columns are
    preserved, except that an existing ``copy`` column is overwritten.
    """
    plan = materialize_as_table(
        _allocate_copies(docs, weights, scale, max_copies, seed)
        .groupBy(*ROW_KEY)
        .agg(F.sum("copies").alias("copies"), F.count("*").alias("repeats"))
        .filter("copies > 0")
    )
    return (
        _join_plan_with_row_number(
            pack_columns(docs, doc=document_key(), group=_group_key()), plan
        )
        .filter("turn <= copies")
        .select(
            "row",
            F.expr("explode(sequence(1, (copies - turn) div repeats + 1)) AS copy"),
        )
        .select(F.col("row").withField("copy", F.col("copy")).alias("row"))
        .select("row.*")
    )


def _group_key() -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return F.struct("source")


def _row_tiebreaker() -> Column:
    """Return a unique id so identical rows can span range partitions. Materialize before sorting."""
    return F.monotonically_increasing_id().alias("serial")


def _join_plan_with_row_number(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Join ``rows`` to ``plan`` and add ``turn``, the row number within each key.

    Only duplicate rows are sorted. The plan is materialized as a table and no window follows its
    joins, so adaptive query execution can split skewed keys in those joins.
    """
    columns = ("row", "copies", "repeats", "turn")
    unique_rows = rows.join(plan.filter("repeats = 1"), ROW_KEY).withColumn(
        "turn", F.lit(1)
    )
    duplicate_plan = plan.filter("repeats > 1")
    if duplicate_plan.isEmpty():
        return unique_rows.select(*columns)
    duplicate_rows = materialize(
        rows.join(duplicate_plan, ROW_KEY).select("*", _row_tiebreaker())
    )
    sort_keys = [F.xxhash64(F.col("row").cast("string")), "serial"]
    numbered = with_running_sums(duplicate_rows, ROW_KEY, sort_keys, turn=F.lit(1))
    return unique_rows.select(*columns).union(numbered.select(*columns))


def _allocate_copies(
    docs: DataFrame, weights: Weights, scale: float, max_copies: int, seed: int
) -> DataFrame:
    word_count = (
        null_to_zero(F.regexp_count("text", F.lit(WORD_PATTERN)))
        .cast("bigint")
        .alias("size")
    )
    doc_sizes = materialize_as_table(
        docs.select(
            _group_key().alias("group"),
            document_key().alias("doc"),
            word_count,
            _row_tiebreaker(),
        )
    )
    sources = doc_sizes.groupBy("group").agg(F.sum("size").alias("source_size"))
    targets = materialize_as_table(
        _compute_capped_targets(_with_weights(sources, weights), scale, max_copies)
    )
    sampling_rate = F.when(
        F.col("size") > 0, F.col("target") / F.col("source_size")
    ).otherwise(0)
    doc_rates = join_large_lookup(doc_sizes, targets, "group").withColumn(
        "expected", sampling_rate.cast(SHARE_TYPE)
    )
    sort_keys = ["size", F.xxhash64("doc", F.lit(seed)), "doc", "serial"]
    running_totals = with_running_sums(
        doc_rates, ["group"], sort_keys, reached="expected"
    )
    offset = F.pmod(F.xxhash64("group", F.lit(seed)), 10**12) / 10**12
    interval_end = F.col("reached") + offset.cast(SHARE_TYPE)
    copies = F.floor(interval_end) - F.floor(interval_end - F.col("expected"))
    return running_totals.withColumn("copies", copies.cast("bigint"))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("A mix needs weights, and none may be negative.")
    weight_array = F.lit([float(value) for value in values])
    if isinstance(weights, Mapping):
        weight_by_source = F.map_from_arrays(F.lit(list(weights)), weight_array)
        return sources.withColumn(
            "weight", null_to_zero(weight_by_source[F.col("group.source")])
        )
    sort_keys = [F.asc_nulls_last("group.source")]
    numbered = with_running_sums(sources, [], sort_keys, place=F.lit(1))
    weight_index = ((F.col("place") - 1) % len(values)).cast("int")
    return numbered.withColumn("weight", weight_array[weight_index]).drop("place")


def _compute_capped_targets(
    sources: DataFrame, scale: float, max_copies: int
) -> DataFrame:
    """Allocate the word budget by weighted water-filling, subject to each source's cap.

    Sources saturate in ascending order of cap / weight. For each source, assuming that all earlier
    ones are saturated gives a lower bound on the words per unit of weight. The maximum of these
    bounds is the exact value.
    """
    capped = materialize_as_table(
        sources.withColumn("cap", max_copies * F.col("source_size"))
    )
    total_words, total_capacity = capped.agg(
        null_to_zero(F.sum("source_size")),
        null_to_zero(F.sum(F.when(F.col("weight") > 0, F.col("cap")))),
    ).first()
    sort_keys = [F.desc(F.col("cap") / F.col("weight")), "group"]
    running_totals = with_running_sums(
        capped.filter("weight > 0"),
        [],
        sort_keys,
        open_caps="cap",
        open_weight="weight",
    )
    remaining_budget = scale * total_words - (total_capacity - F.col("open_caps"))
    (words_per_weight,) = running_totals.agg(
        null_to_zero(F.max(remaining_budget / F.col("open_weight")))
    ).first()
    target = F.least(F.col("cap").cast("double"), words_per_weight * F.col("weight"))
    return capped.select("group", "source_size", target.alias("target"))
