"""Near-duplicate detection using one-permutation MinHash, LSH banding and star-graph candidates.

1. Documents with identical shingle sets collapse into one *node*, so exact duplicates share a
   single signature.
2. Each bucket's members are compared only with its hub: the member with the largest total bucket
   size, which in a cluster of near duplicates is the closest to the original. A bucket of n members
   therefore yields n - 1 candidate pairs. Every pair is verified against the full shingle sets.
3. A member that does not match its hub may still match another member. Buckets that still span
   multiple components therefore get a second, exact matching pass on their members' rarest
   shingles, using the prefix and positional filters from Xiao et al., "Efficient Similarity Joins
   for Near Duplicate Detection" (2008). This pass skips pairs within a component and pairs that
   share only boilerplate.

Two documents that share a bucket and meet the similarity threshold always end up in the same
connected component.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwatt.llm.batches import map_rows, with_struct_fields
from stockwatt.llm.documents import document_key, pack_columns, sanitize_text
from stockwatt.llm.kernels.minhash import (
    compute_band_keys,
    intersection_size,
    build_shingle_sets,
    compute_signatures,
)
from stockwatt.operators.components import find_connected_components
from stockwatt.operators.joins import join_large_lookup
from stockwatt.session import materialize_as_table

SKETCH_SCHEMA = "n_shingles bigint, digest binary, buckets array<bigint>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling, similarity threshold and LSH settings for near-duplicate detection.

    Texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``percent``. With the default bands, a pair at exactly 80% has about a 5 in a million
    chance of sharing no bucket.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_rows: int = 6

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether two sets with the given sizes and ``overlap`` meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()


def find_near_duplicate_groups(
    docs: DataFrame, likeness: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    The component id is the smallest id in the connected component, and the row with that id is
    kept. Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle
    size has one shingle; a null or empty text has none and forms its own component. Long texts are
    not truncated.

    Rows are matched on text regardless of id, and duplicate rows are all returned. The component
    id is null only if the component has no non-null id. Other columns are ignored, and empty input
    returns no rows.
    """
    component_id = F.col("keeper.id")
    return _assign_representatives(docs, likeness).select(
        F.col("doc.id").alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        F.col("doc.id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Keep exactly one row per group, with all its columns, even if rows or ids are duplicated."""
    representatives = (
        _assign_representatives(docs, likeness)
        .filter(F.col("doc") == F.col("keeper"))
        .select("doc")
    )
    dedup_window = Window.partitionBy("doc").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    return (
        pack_columns(docs, doc=document_key())
        .withColumn("repeat", F.row_number().over(dedup_window))
        .filter("repeat = 1")
        .join(representatives.distinct(), "doc", "left_semi")
        .select("row.*")
    )


def _assign_representatives(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc`` key, ``n_shingles`` and group representative's key (``keeper``)."""
    texts = docs.select(document_key().alias("doc"), sanitize_text().alias("text"))
    sketch = map_rows(partial(_compute_sketches, likeness), SKETCH_SCHEMA, "text")
    # Salts are row hashes, so identical rows need a materialized unique id to get different salts.
    row_id = F.monotonically_increasing_id()
    sketches = materialize_as_table(
        with_struct_fields(texts, sketch).drop("text").withColumn("serial", row_id)
    )
    nodes = materialize_as_table(
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(
            _min_document_key("doc").alias("doc"),
            F.any_value("buckets").alias("buckets"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    components = _find_components(nodes, texts, likeness)
    labeled_nodes = materialize_as_table(
        _with_component(nodes.select("node", "digest", "doc"), components)
    )
    min_keys = labeled_nodes.groupBy("component").agg(
        _min_document_key("doc").alias("keeper")
    )
    representatives = join_large_lookup(labeled_nodes, min_keys, "component").select(
        "digest", "keeper"
    )
    rows = join_large_lookup(
        sketches.drop("buckets"), representatives, "digest", "left"
    )
    return rows.select("doc", "n_shingles", F.coalesce("keeper", "doc").alias("keeper"))


def _min_document_key(key: str) -> Column:
    return F.min_by(key, F.struct(F.col(key)["id"].isNull(), key))


def _with_component(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots, "node", "left")
    return joined.withColumn("component", F.coalesce("root", "node")).drop("root")


def _find_components(
    nodes: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the component ``root`` of each ``node`` connected to a node with a smaller id."""
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        node_buckets.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    members = materialize_as_table(
        join_large_lookup(node_buckets, shared_buckets, "bucket")
    )
    sets = materialize_as_table(
        members.groupBy("node")
        .agg(F.sum("size").alias("company"))
        .join(nodes, "node")
        .join(texts.dropDuplicates(["doc"]), "doc")
        .select("node", "company", "n_shingles", "text")
    )
    edges = materialize_as_table(
        _verify_candidates(_build_star_edges(members, sets), sets, likeness)
    )
    roots = find_connected_components(edges)
    # Skip buckets of size two: the star pass has already compared their only pair.
    labeled = _with_component(
        members.filter("size > 2").select("bucket", "node"), roots
    )
    prefixes = materialize_as_table(
        _select_rare_prefixes(
            _find_unresolved_sets(materialize_as_table(labeled), sets), likeness
        )
    )
    extra_edges = materialize_as_table(
        _verify_candidates(
            _find_cross_component_pairs(prefixes, likeness), sets, likeness
        )
    )
    return (
        roots
        if extra_edges.isEmpty()
        else find_connected_components(roots.union(extra_edges))
    )


def _build_star_edges(members: DataFrame, sets: DataFrame) -> DataFrame:
    scored = members.join(sets.select("node", "company"), "node")
    hubs = scored.groupBy("bucket").agg(
        F.max(F.struct("company", "node"))["node"].alias("hub")
    )
    return join_large_lookup(members, hubs, "bucket").filter("node != hub")


def _find_unresolved_sets(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the sets that share a bucket with another component, labeled with their ``component``."""
    buckets = members.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("mixed")
    )
    unresolved = join_large_lookup(
        members, buckets.filter("mixed"), "bucket", "left_semi"
    )
    return (
        unresolved.groupBy("node")
        .agg(F.min("component").alias("component"))
        .join(sets, "node")
    )


def _select_rare_prefixes(sets: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each set's prefix: the shingles that could be the rarest one shared with a match.

    ``remaining`` counts a shingle and all more frequent ones in its set. It is an upper bound on the
    overlap of any pair for which that shingle is the rarest shared one.
    """
    shingle_struct = map_rows(
        partial(_compute_shingles, likeness), "shingles array<bigint>", "text"
    )
    shingles = materialize_as_table(
        with_struct_fields(sets, shingle_struct).drop("text")
    ).select("node", "component", "n_shingles", F.explode("shingles").alias("shingle"))
    shared_shingles = shingles.groupBy("shingle").count().filter("count > 1")
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    return (
        join_large_lookup(shingles, shared_shingles, "shingle")
        .withColumn("remaining", F.row_number().over(frequency_window).cast("bigint"))
        .filter(
            likeness.reached(
                F.col("remaining"), F.col("n_shingles"), F.col("remaining")
            )
        )
        .drop("count")
    )


def _find_cross_component_pairs(
    prefixes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Generate candidate pairs of nodes in different components that share a prefix shingle.

    Only nodes outside a shingle's largest component probe for matches. They are joined to set sizes
    first, so nodes whose size cannot meet the threshold are pruned before pairs are generated.
    """
    largest_components = (
        prefixes.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(F.max(F.struct("count", "component"))["component"].alias("component"))
    )
    probes = join_large_lookup(
        prefixes, largest_components, ["shingle", "component"], "left_anti"
    ).select(
        "shingle",
        F.struct("node", "component", "n_shingles", "remaining").alias("outsider"),
    )
    max_overlap = F.least("remaining", "outsider.remaining")
    can_match = likeness.reached(
        max_overlap, F.col("n_shingles"), F.col("outsider.n_shingles")
    )
    sizes = prefixes.groupBy("shingle", "n_shingles").agg(
        F.max("remaining").alias("remaining")
    )
    eligible_probes = probes.join(sizes, "shingle").filter(can_match).drop("remaining")
    return (
        join_large_lookup(prefixes, eligible_probes, ["shingle", "n_shingles"])
        .filter(can_match & (F.col("component") != F.col("outsider.component")))
        .select(
            F.greatest("node", "outsider.node").alias("node"),
            F.least("node", "outsider.node").alias("hub"),
        )
    )


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the distinct (``node``, ``hub``) pairs whose full shingle sets meet the threshold."""
    texts = sets.select("node", "n_shingles", "text")
    pairs = materialize_as_table(candidates.select("node", "hub").distinct())
    hubs = texts.toDF("hub", "hub_shingles", "hub_text")
    text_pairs = join_large_lookup(pairs, hubs, "hub").join(texts, "node")
    overlap = map_rows(
        partial(_count_shared_shingles, likeness), "common bigint", "text", "hub_text"
    )
    is_match = likeness.reached(
        F.col("common"), F.col("n_shingles"), F.col("hub_shingles")
    )
    return (
        with_struct_fields(text_pairs, overlap).filter(is_match).select("node", "hub")
    )


def _compute_sketches(likeness: SimilarityConfig, texts: pa.Array) -> tuple:
    sets = build_shingle_sets(texts, likeness.shingle_words)
    band_keys = compute_band_keys(
        compute_signatures(sets, likeness.bands * likeness.band_rows), likeness.bands
    )
    return (
        list(map(len, sets)),
        list(map(xxhash.xxh3_128_digest, sets)),
        list(band_keys),
    )


def _compute_shingles(
    likeness: SimilarityConfig, texts: pa.Array
) -> tuple[list[np.ndarray]]:
    return (
        [
            hashes.view(np.int64)
            for hashes in build_shingle_sets(texts, likeness.shingle_words)
        ],
    )


def _count_shared_shingles(
    likeness: SimilarityConfig, texts: pa.Array, others: pa.Array
) -> tuple[list[int]]:
    encoded = pa.concat_arrays([texts, others]).dictionary_encode()
    sets = build_shingle_sets(encoded.dictionary, likeness.shingle_words)
    pairs = encoded.indices.to_numpy().reshape(2, -1).T
    return ([intersection_size(sets[left], sets[right]) for left, right in pairs],)
