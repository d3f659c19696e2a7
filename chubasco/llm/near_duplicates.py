"""Near-duplicate detection using weighted MinHash LSH with DartMinHash signatures (Christiani, 2020).

Texts whose signatures match on a full band share a bucket, and every edge is verified against the actual texts.
A skewed bucket may hold a third of the corpus, so its pairs are never materialized:

1. Exact duplicates are collapsed into one node.
2. Each node is compared with a single hub, the highest-degree node in its buckets, and each hub with another hub.
   This resolves a near-duplicate cluster of any size in linear time, even one with several centres.
3. Buckets that still span multiple clusters are split into blocks. Each task compares the signatures of a pair of
   blocks (a tile), skipping pairs within the bucket's largest cluster. Only texts in a candidate pair are fetched for
   exact verification.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from chubasco.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    doc_id_from_order,
    map_groups,
    map_texts,
    unique_column_name,
)
from chubasco.llm.words import (
    VERBATIM,
    TokenizedTexts,
    combine_hashes,
    expand_counts,
    hash_slices,
)
from chubasco.operators.components import connected_components
from chubasco.runtime import materialize_and_clean_up, materialize, materialize_observed

# Poisson(1) CDF scaled to 64 bits, for inverse transform sampling from a uniform hash.
_POISSON_CDF = np.cumsum(
    [2**64 / (math.e * math.factorial(n)) for n in range(14)]
).astype(np.uint64)
_EMPTY_BIN = np.iinfo(np.int64).max

WeightedSet = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are near duplicates if their shingles of `shingle_words` lowercased words have a weighted Jaccard
    similarity of at least `threshold`. A shingle's weight is its count raised to `damping`: 1 compares multisets and 0
    compares plain sets. The default bands have a false negative rate of 6e-5 at the threshold and 3e-7 at a similarity
    of 0.85. A task holds at most two blocks of about `block_rows` texts each.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    damping: float = 1.0
    bands: int = 32
    band_size: int = 6
    block_rows: int = 256

    @property
    def coordinates(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_size

    @property
    def least_agreement(self) -> float:
        """The five-sigma lower bound on the number of matching signature coordinates between near duplicates."""
        expected = self.coordinates * self.threshold
        return expected - 5 * math.sqrt(expected * (1 - self.threshold))


def build_shingle_sets(
    texts: pa.Array, likeness: SimilarityConfig
) -> list[WeightedSet]:
    """Return each text's sorted shingle hashes and weights. An empty or too-short text yields a single shingle."""
    words = TokenizedTexts(pc.utf8_lower(texts), VERBATIM)
    num_shingles = np.maximum(words.counts - likeness.shingle_words + 1, 1)
    row, start = expand_counts(num_shingles)
    lengths = np.minimum(words.counts, likeness.shingle_words)[row]
    hashes = hash_slices(words.hashes(), words.bounds[row] + start, lengths)
    hash_counts = (
        np.unique(group, return_counts=True)
        for group in np.split(hashes, np.cumsum(num_shingles)[:-1])
    )
    return [
        (elements, counts ** float(likeness.damping))
        for elements, counts in hash_counts
    ]


def weighted_jaccard(left: WeightedSet, right: WeightedSet) -> float:
    """Compute the exact weighted Jaccard similarity."""
    indices = np.minimum(np.searchsorted(right[0], left[0]), len(right[0]) - 1)
    intersection = np.minimum(left[1], right[1][indices])[
        right[0][indices] == left[0]
    ].sum()
    return intersection / (left[1].sum() + right[1].sum() - intersection)


def signature(weighted_set: WeightedSet, num_hashes: int) -> np.ndarray:
    """Compute a DartMinHash signature: for each coordinate, 16 bits of the lowest-ranked dart that hits the set.

    Each element has a strip of the weight-rank plane, divided into unit cells. Hashes determine the number of darts
    in a cell, their positions and the coordinate each belongs to. A dart hits if it falls below the element's weight.
    Only the lowest-ranked cells are scanned, so the cost is the set's weight plus k log k rather than their product.
    """
    elements, weights = weighted_set
    element_idx, column = expand_counts(np.ceil(weights).astype(np.int64))
    column_hashes = combine_hashes(elements[element_idx], column + 1)
    widths = (weights[element_idx] - column) * 2**16
    min_ranks = np.full(num_hashes, _EMPTY_BIN)
    rows_per_pass = math.ceil(num_hashes * (math.log(num_hashes) + 1.5) / weights.sum())
    for first_row in count(0, rows_per_pass):
        cell_hashes = combine_hashes(
            column_hashes, np.arange(first_row, first_row + rows_per_pass)[:, None]
        ).ravel()
        cell_idx, dart_idx = expand_counts(np.searchsorted(_POISSON_CDF, cell_hashes))
        darts = combine_hashes(cell_hashes[cell_idx], dart_idx).view(np.int64)
        row, column = np.divmod(cell_idx, len(column_hashes))
        ranks = np.where(
            darts >> 48 & 0xFFFF < widths[column],
            (first_row + row) << 32 | darts & 0xFFFFFFFF,
            _EMPTY_BIN,
        )
        np.minimum.at(min_ranks, (darts >> 32 & 0xFFFF) * num_hashes >> 16, ranks)
        if min_ranks.max() < _EMPTY_BIN:
            return min_ranks.astype(np.uint16)


def _compute_signatures(docs: pa.RecordBatch, likeness: SimilarityConfig) -> list:
    signatures = [
        signature(shingles, likeness.coordinates).tobytes()
        for shingles in build_shingle_sets(docs["text"], likeness)
    ]
    return [docs["order"], docs["version"], signatures]


def _find_candidate_members(
    members: list[dict], likeness: SimilarityConfig
) -> Iterator[tuple]:
    """Yield the tile members that belong to a candidate pair whose first matching band is this tile's band."""
    nodes, labels, is_left = (
        np.array([member[name] for member in members])
        for name in ("node", "label", "leads")
    )
    signatures = np.frombuffer(
        b"".join(member["signature"] for member in members), np.uint16
    ).reshape(len(nodes), -1)
    band, candidates = members[0]["band"], {}
    for row in np.flatnonzero(is_left):
        is_right = np.arange(len(nodes)) > row if members[0]["one_block"] else ~is_left
        other_rows = np.flatnonzero(is_right & (labels != labels[row]))
        matches = signatures[other_rows] == signatures[row]
        similar_idx = np.flatnonzero(matches.sum(axis=1) >= likeness.least_agreement)
        band_matches = (
            matches[similar_idx]
            .reshape(-1, likeness.bands, likeness.band_size)
            .all(axis=2)
        )
        if matched_nodes := nodes[
            other_rows[similar_idx[~band_matches[:, :band].any(axis=1)]]
        ].tolist():
            candidates[members[row]["node"]] = matched_nodes
    candidate_nodes = set(candidates).union(*candidates.values())
    for member in members:
        if member["node"] in candidate_nodes:
            yield member["tile"], member["node"], member["label"], candidates.get(
                member["node"], []
            )


def _find_spanning_edges(
    members: list[dict], likeness: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield verified edges between the labels in a tile, skipping pairs that are already connected."""
    shingles = build_shingle_sets(
        pa.array([member["text"] for member in members], pa.large_string()), likeness
    )
    row_by_node = {member["node"]: row for row, member in enumerate(members)}
    classes = np.array([member["label"] for member in members])
    for row, member in enumerate(members):
        for other in map(row_by_node.get, member["partners"]):
            if (
                classes[row] != classes[other]
                and weighted_jaccard(shingles[row], shingles[other])
                >= likeness.threshold
            ):
                classes[classes == classes[row]] = classes[other]
                yield member["label"], members[other]["label"]


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    with_text = materialize(candidates).join(texts, "node")
    return materialize(
        map_groups(
            with_text,
            "tile",
            partial(_find_spanning_edges, likeness=likeness),
            "a bigint, b bigint",
        )
    )


def _find_shared_buckets(nodes: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return one row per `node` in each multi-node `bucket`, with the bucket's `band`, `hub` and `hub_company`.

    `company` is a node's degree: the number of other members, summed over its buckets. The hub is the bucket's
    highest-degree node.
    """
    width = 2 * likeness.band_size
    members = nodes.selectExpr(
        "node", "signature", f"explode(sequence(0, {likeness.bands - 1})) AS band"
    )
    members = members.selectExpr(
        "node",
        "band",
        f"xxhash64(band, substr(signature, band * {width} + 1, {width})) bucket",
    )
    bucket_sizes = materialize(members.groupBy("bucket").count().filter("count > 1"))
    degree = F.sum(col("count") - 1).over(Window.partitionBy("node"))
    members = materialize(
        members.join(bucket_sizes, "bucket").select(
            "bucket", "band", "node", degree.alias("company")
        )
    )
    hub_aggs = expr("max((company, node)).node AS hub"), expr(
        "max(company) AS hub_company"
    )
    hubs = materialize(members.groupBy("bucket").agg(*hub_aggs))
    return materialize(members.join(hubs, "bucket").drop("company"))


def _build_hub_candidates(members: DataFrame, block_rows: int) -> DataFrame:
    """Build tiles that pair each node with the hub it shares the most buckets with, excluding itself.

    A hub's degree limits how many nodes are assigned to it, which bounds the tile size. The hub's text is fetched
    once per tile.
    """
    shared_counts = (
        members.filter("node != hub").groupBy("node", "hub", "hub_company").count()
    )
    best_hubs = (
        shared_counts.groupBy("node")
        .agg(expr("max((count, hub_company, hub)) AS best"))
        .select("node", "best.*")
    )
    tile_sql = (
        f"xxhash64(hub, pmod(hash(node), ceil(hub_company / {block_rows}))) AS tile"
    )
    tile_members = best_hubs.selectExpr(
        tile_sql, "hub", "explode(array(node, hub)) AS node"
    ).distinct()
    return tile_members.selectExpr(
        "tile", "node", "node AS label", "array_remove(array(hub), node) AS partners"
    )


def _label_by_root_hub(hub_edges: DataFrame) -> DataFrame:
    """Set the `label` of each `node` linked to a hub to the root of its hub chain, using pointer jumping.

    Every edge points to a better-connected node, so there are no cycles. Each iteration halves the chain lengths.
    """
    labels = hub_edges.selectExpr("a AS node", "b AS label")
    while True:
        parents = labels.selectExpr("node AS label", "label AS above")
        joined, metrics = materialize_observed(
            labels.join(parents, "label", "left"), moved=F.count("above")
        )
        labels = joined.selectExpr("node", "coalesce(above, label) AS label")
        if not metrics["moved"]:
            return labels


def _assign_tiles(members: DataFrame, block_rows: int) -> DataFrame:
    """Assign members to tiles so that any two in the same bucket with different labels share exactly one tile."""
    cluster_sizes = members.groupBy("bucket", "label").count()
    buckets = cluster_sizes.groupBy("bucket").agg(
        expr("max((count, label)) AS largest"), expr("sum(count) AS size")
    )
    blocks = buckets.filter("largest.count < size").selectExpr(
        "bucket",
        "largest.label AS main",
        f"ceil((size - largest.count) / {block_rows}) AS loose",
        f"ceil(largest.count / {block_rows}) AS settled",
    )
    return (
        members.join(materialize(blocks), "bucket")
        .withColumn(
            "block",
            expr(
                "if(label = main, loose + pmod(hash(node), settled), pmod(hash(node), loose))"
            ),
        )
        .withColumn(
            "other",
            expr("explode(sequence(0, if(label = main, loose, loose + settled) - 1))"),
        )
        .selectExpr(
            "xxhash64(bucket, least(block, other), greatest(block, other)) AS tile",
            "block <= other AS leads",
            "block = other AS one_block",
            "band",
            "node",
            "label",
        )
    )


def _find_duplicate_edges(
    docs: DataFrame, nodes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return enough verified edges (`a`, `b`) to connect the nodes of each duplicate class."""
    members = materialize_and_clean_up(
        docs.sparkSession, lambda: _find_shared_buckets(nodes, likeness)
    )
    member_keys = materialize(
        nodes.join(members.select("node").distinct(), "node").select(
            *DOCUMENT_KEY, "node"
        )
    )
    texts = materialize(
        docs.dropDuplicates(DOCUMENT_KEY)
        .join(member_keys, DOCUMENT_KEY)
        .select("node", "text")
    )

    clusters = _label_by_root_hub(
        _verify_candidates(
            _build_hub_candidates(members, likeness.block_rows), texts, likeness
        )
    )
    labelled = members.select("bucket", "band", "node").join(clusters, "node", "left")
    tiles = _assign_tiles(
        materialize(labelled.withColumn("label", coalesce("label", "node"))),
        likeness.block_rows,
    )
    candidates = map_groups(
        tiles.join(nodes.select("node", "signature"), "node"),
        "tile",
        partial(_find_candidate_members, likeness=likeness),
        "tile bigint, node bigint, label bigint, partners array<bigint>",
    )
    return clusters.toDF("a", "b").union(
        _verify_candidates(candidates, texts, likeness)
    )


def _assign_duplicate_classes(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each row's key, the key of the `first` document in its duplicate class, and the `class_size`."""
    docs = docs.select(*document_key(), "text")
    signatures = map_texts(
        docs,
        partial(_compute_signatures, likeness=likeness),
        "order bigint, version bigint, signature binary",
    )
    # A single 64-bit hash would collide across billions of texts, so exact duplicates must also match on signature.
    signatures = materialize(signatures.withColumn("sketch", xxhash64("signature")))
    nodes = signatures.groupBy("version", "sketch", "signature").agg(
        expr("min(order) order"), expr("count(*) copies")
    )
    nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))

    components = connected_components(_find_duplicate_edges(docs, nodes, likeness))
    nodes = materialize(nodes.drop("signature").join(components, "node", "left"))
    key = struct(*DOCUMENT_KEY)
    connected = nodes.filter(isnotnull("component"))
    class_stats = connected.groupBy("component").agg(
        F.min(key).alias("first"), F.sum("copies").alias("class_size")
    )
    connected = connected.join(materialize(class_stats), "component").select(
        "version", "sketch", "first", "class_size"
    )
    isolated = nodes.filter(isnull("component")).select(
        "version", "sketch", key, "copies"
    )
    return signatures.drop("signature").join(
        materialize(connected.union(isolated)), ["version", "sketch"]
    )


def near_duplicate_classes(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row to a near-duplicate class, returning `doc_id`, `class_id`, `class_size` in rows and `is_kept`.

    A class is a connected component of the near-duplicate graph. Its id is the smallest document id (nulls last), and
    that document is flagged `is_kept`. Null texts and texts without words are all duplicates of each other. Duplicate
    rows get identical results.
    """

    def build_classes() -> DataFrame:
        is_kept = (struct(*DOCUMENT_KEY) == col("first")).alias("is_kept")
        id_cols = doc_id_from_order("order").alias("doc_id"), doc_id_from_order(
            "first.order"
        ).alias("class_id")
        return _assign_duplicate_classes(docs, likeness).select(
            *id_cols, "class_size", is_kept
        )

    return materialize_and_clean_up(docs.sparkSession, build_classes)


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per class, with all columns: the document `near_duplicate_classes` flags as `is_kept`."""
    key_cols = [unique_column_name(docs, name) for name in DOCUMENT_KEY]
    is_kept = struct(*DOCUMENT_KEY) == col("first")
    canonical_keys = materialize_and_clean_up(
        docs.sparkSession,
        lambda: _assign_duplicate_classes(docs, likeness)
        .filter(is_kept)
        .select(DOCUMENT_KEY),
    )
    keyed_docs = docs.withColumns(dict(zip(key_cols, document_key()))).dropDuplicates(
        key_cols
    )
    return keyed_docs.join(canonical_keys.toDF(*key_cols), key_cols, "semi").drop(
        *key_cols
    )
