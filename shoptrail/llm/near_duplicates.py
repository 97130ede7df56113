"""Near-duplicate detection using LSH banding of ProbMinHash signatures and exact verification.

Two documents have an edge if they share a bucket in any band and meet the similarity threshold. A duplicate class
is a connected component of that graph. Bucket size is unbounded, but buckets are never expanded into a row per pair:

1. Documents with identical shingles are deduplicated, with the smallest id as their representative.
2. Each representative is verified against the most central document that it shares a bucket with. This resolves
   most buckets, however large, with one comparison per document.
3. In buckets that still contain several classes, documents with too much unique text are pruned. This eliminates
   the buckets caused by boilerplate.
4. The remaining documents are compared in tiles of bounded size. Each tile emits only edges that merge two classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.arrays import matrix_to_list_array, python_values
from shoptrail.llm.batches import Columns, map_batches, map_partitions
from shoptrail.llm.probminhash import (
    band_keys,
    shingle,
    compute_signatures,
    similarity,
    similarity_bounds,
)
from shoptrail.llm.tables import deduplicate_by_key
from shoptrail.primitives.graphs import connected_components
from shoptrail.primitives.joins import lookup_join
from shoptrail.runtime import materialize, materialize_with_cleanup, shuffle_partitions

_EDGE_SCHEMA = "src bigint, dst bigint"


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity, LSH banding and tiling settings for near-duplicate detection.

    With the defaults, banding misses one in 17,000 pairs at the threshold and one in 4 million at 0.85.
    A tile holds two blocks, each limited to roughly ``block_documents`` documents and ``block_shingles`` shingles.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows_per_band: int = 6
    block_documents: int = 512
    block_shingles: int = 250_000

    @property
    def cutoff(self) -> float:
        """The threshold minus a floating-point tolerance, so that pairs exactly at the threshold still match."""
        return self.threshold - 1e-9


def near_duplicate_classes(
    documents: DataFrame, settings: NearDuplicateSettings | None = None
) -> DataFrame:
    """Return each ``doc_id`` with its ``class_id``, the smallest id in its class.

    Texts are lower-cased and split on whitespace, and shingles are weighted by their count. A text shorter than one
    shingle matches only texts with the same words, and a null or blank text matches nothing. Rows with a null id
    are dropped, and duplicate rows count as one document.
    """
    return _assign_duplicate_classes(
        deduplicate_by_key(documents.select("doc_id", "text")),
        settings or NearDuplicateSettings(),
    )


def drop_near_duplicates(
    documents: DataFrame, settings: NearDuplicateSettings | None = None
) -> DataFrame:
    """Keep one row per class of :func:`near_duplicate_classes`: the document with the smallest id."""
    documents = deduplicate_by_key(documents)
    texts, settings = (
        documents.select("doc_id", "text"),
        settings or NearDuplicateSettings(),
    )
    duplicate_ids = materialize_with_cleanup(
        lambda: _assign_duplicate_classes(texts, settings)
        .filter("doc_id != class_id")
        .select("doc_id")
    )
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _assign_duplicate_classes(
    texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    schema = "doc_id bigint, fingerprint binary, shingles bigint, buckets array<bigint>"
    signatures = materialize(
        map_batches(
            texts, partial(_compute_batch_signatures, settings=settings), schema
        )
    )
    non_empty = signatures.filter("shingles > 0")
    representatives = non_empty.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"),
        F.first("shingles").alias("shingles"),
        F.first("buckets").alias("buckets"),
    )
    members = representatives.select(
        "doc_id", "shingles", F.explode("buckets").alias("bucket")
    )
    bucket_sizes = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("bucket_size"))
        .filter("bucket_size > 1")
    )
    members = materialize(lookup_join(members, bucket_sizes, "bucket"))
    candidates = materialize(
        texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
    )

    centre_components = materialize(
        connected_components(_find_edges_to_centres(members, candidates, settings))
    )
    unresolved = _filter_multi_class_buckets(
        _relabel(members.withColumn("class_id", F.col("doc_id")), centre_components)
    )
    prunable_ids = _find_prunable_documents(
        candidates.join(unresolved.select("doc_id").distinct(), "doc_id", "left_semi"),
        settings,
    )
    tiles = _assign_tiles(
        _filter_multi_class_buckets(
            materialize(unresolved.join(prunable_ids, "doc_id", "left_anti"))
        ),
        settings,
    )
    tile_components = connected_components(
        _find_edges_in_tiles(tiles, candidates, settings)
    )

    classes = representatives.select("fingerprint", F.col("doc_id").alias("class_id"))
    labelled = lookup_join(
        non_empty,
        _relabel(_relabel(classes, centre_components), tile_components),
        "fingerprint",
    )
    return labelled.select("doc_id", "class_id").union(
        signatures.filter("shingles = 0").select("doc_id", "doc_id")
    )


def _compute_batch_signatures(
    batch: pa.RecordBatch, settings: NearDuplicateSettings
) -> Columns:
    shingle_sets = shingle(batch["text"], settings.shingle_words)
    signatures = compute_signatures(
        shingle_sets, settings.bands * settings.rows_per_band
    )
    return {
        "doc_id": batch["doc_id"],
        "fingerprint": [
            xxhash.xxh3_128_digest(hashes.tobytes() + weights.tobytes())
            for hashes, weights in shingle_sets
        ],
        "shingles": [len(hashes) for hashes, _ in shingle_sets],
        "buckets": matrix_to_list_array(band_keys(signatures, settings.bands)),
    }


def _relabel(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each ``class_id`` with its connected component id, leaving unmatched ids unchanged."""
    labelled = lookup_join(
        df, components.withColumnRenamed("node", "class_id"), "class_id", "left"
    )
    return labelled.withColumn("class_id", F.coalesce("component", "class_id")).drop(
        "component"
    )


def _find_edges_to_centres(
    members: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Verify each document against the highest-degree document in its buckets, which is usually the original."""
    degrees = members.groupBy("doc_id").agg(
        F.sum(F.col("bucket_size") - 1).alias("neighbours")
    )
    most_central = F.max(F.struct("neighbours", "doc_id"))
    centres = (
        members.join(degrees, "doc_id")
        .groupBy("bucket")
        .agg(most_central.alias("centre"))
    )
    pairs = (
        lookup_join(members, centres, "bucket")
        .groupBy(F.col("doc_id").alias("src"))
        .agg(F.max("centre")["doc_id"].alias("dst"))
        .filter("src != dst")
    )

    def verify_pairs(batch: pa.RecordBatch) -> Columns:
        shingles_by_side = (
            shingle(batch[column], settings.shingle_words)
            for column in ("src_text", "dst_text")
        )
        is_similar = (
            np.fromiter(map(similarity, *shingles_by_side), float) >= settings.cutoff
        )
        return {
            "src": batch["src"].filter(is_similar),
            "dst": batch["dst"].filter(is_similar),
        }

    text_pairs = pairs.join(texts.toDF("src", "src_text"), "src").join(
        texts.toDF("dst", "dst_text"), "dst"
    )
    return map_batches(text_pairs, verify_pairs, _EDGE_SCHEMA)


def _filter_multi_class_buckets(members: DataFrame) -> DataFrame:
    """Return the members of multi-class buckets, flagging those in their bucket's ``largest`` class.

    The result is materialized. Otherwise a later step keyed by bucket would reuse this join's partitioning and
    prevent Spark from splitting skewed partitions.
    """
    multi_class = (
        members.groupBy("bucket", "class_id")
        .count()
        .groupBy("bucket")
        .agg(
            F.count("*").alias("classes"),
            F.max(F.struct("count", "class_id"))["class_id"].alias("largest_class"),
        )
        .filter("classes > 1")
    )
    flagged = lookup_join(members, multi_class, "bucket").withColumn(
        "largest", F.col("class_id") == F.col("largest_class")
    )
    return materialize(
        flagged.select("bucket", "doc_id", "class_id", "shingles", "largest")
    )


def _find_prunable_documents(
    texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return the ``doc_id`` of each text with too much weight in unique shingles to reach the similarity threshold."""

    def explode_shingle_weights(batch: pa.RecordBatch) -> Columns:
        hashes, weights = zip(
            *shingle(batch["text"], settings.shingle_words), strict=True
        )
        return {
            "shingle": np.concatenate(hashes).view(np.int64),
            "doc_id": np.repeat(batch["doc_id"].to_numpy(), list(map(len, hashes))),
            "share": np.concatenate(
                [doc_weights / doc_weights.sum() for doc_weights in weights]
            ),
        }

    return (
        map_batches(
            texts,
            explode_shingle_weights,
            "shingle bigint, doc_id bigint, share double",
        )
        .groupBy("shingle")
        .agg(
            F.count("*").alias("texts"),
            F.min("doc_id").alias("doc_id"),
            F.min("share").alias("share"),
        )
        .filter("texts = 1")
        .groupBy("doc_id")
        .agg(F.sum("share").alias("own_share"))
        .filter(1 - F.col("own_share") < settings.cutoff)
        .select("doc_id")
    )


def _assign_tiles(members: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Assign documents to tiles so that any two in the same bucket but different classes share a ``tile``.

    A bucket's largest class gets separate blocks, which need not be compared with each other. Buckets with the same
    members get the same tiles.
    """
    is_largest = F.col("largest")

    def count_blocks(condition: Column) -> Column:
        doc_count = F.count_if(condition)
        shingle_count = F.sum(F.when(condition, F.col("shingles")))
        required_blocks = F.greatest(
            doc_count / settings.block_documents,
            shingle_count / settings.block_shingles,
        )
        return F.least(F.ceil(required_blocks), doc_count)

    bucket_layouts = members.groupBy("bucket").agg(
        F.bit_xor(F.xxhash64("doc_id")).alias("membership"),
        count_blocks(~is_largest).alias("minor_blocks"),
        count_blocks(is_largest).alias("major_blocks"),
    )
    n_minor = F.col("minor_blocks")
    n_major = F.col("major_blocks")
    id_hash = F.xxhash64("doc_id")
    tile_id = F.xxhash64(
        "membership", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return (
        lookup_join(members, bucket_layouts, "bucket")
        .withColumn(
            "block",
            F.when(is_largest, n_minor + F.pmod(id_hash, n_major)).otherwise(
                F.pmod(id_hash, n_minor)
            ),
        )
        .withColumn(
            "partner",
            F.explode(
                F.sequence(
                    F.lit(0),
                    F.when(is_largest, n_minor).otherwise(n_minor + n_major) - 1,
                )
            ),
        )
        .filter("block != partner")
        .select(tile_id.alias("tile"), "doc_id", "class_id")
        .distinct()
    )


def _find_edges_in_tiles(
    tiles: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return edges between class ids that form a spanning forest of each tile's similarity graph."""

    def iter_shingled_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            shingle_sets = shingle(batch["text"], settings.shingle_words)
            yield from zip(
                python_values(batch["tile"]),
                python_values(batch["class_id"]),
                shingle_sets,
                strict=True,
            )

    def find_partition_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, tile_rows in groupby(iter_shingled_rows(batches), itemgetter(0)):
            _, class_ids, shingle_sets = zip(*tile_rows, strict=True)
            labels, edges = np.array(class_ids), []
            is_candidate = np.triu(
                similarity_bounds(shingle_sets) >= settings.cutoff
            ) & (labels[:, None] != labels)
            for left in np.flatnonzero(is_candidate.any(axis=1)):
                for right in np.flatnonzero(
                    is_candidate[left] & (labels != labels[left])
                ):
                    if (
                        labels[left] != labels[right]
                        and similarity(shingle_sets[left], shingle_sets[right])
                        >= settings.cutoff
                    ):
                        labels[labels == labels[right]] = labels[left]
                        edges.append((class_ids[left], class_ids[right]))
            if edges:
                yield dict(zip(("src", "dst"), zip(*edges, strict=True), strict=True))

    # Near-duplicates compress so well that AQE would otherwise coalesce all tiles into a few tasks.
    partitioned = tiles.join(texts, "doc_id").repartition(
        shuffle_partitions(tiles.sparkSession), "tile"
    )
    # The spanning forest depends on row order, so sort to ensure that a retried task emits the same edges.
    return map_partitions(
        partitioned.sortWithinPartitions("tile", "doc_id"),
        find_partition_edges,
        _EDGE_SCHEMA,
    )
