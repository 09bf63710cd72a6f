"""Cluster candidate buckets into verified near-duplicate groups without materializing all pairs in a bucket.

1. Exact duplicates are collapsed into one *node*.
2. Each bucket selects a pivot, and buckets with the same pivot are merged into a *canopy*. Every candidate pair
   shares a canopy, and a text is shuffled once for each of its few canopies instead of once per bucket.
3. Canopies are partitioned into blocks of bounded weight. A task verifies a block and emits a spanning forest.
4. If a canopy has several blocks, the members outside its largest group are compared with all others, in
   tiles that hold parity bitmaps instead of texts. A canopy that is already a single group needs no tiles.

No candidate is dropped. Only step 4 can scale superlinearly: its cost is the number of texts in a canopy
that are not near duplicates of its largest group, times the size of that canopy.
"""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askloom.llm.components import connected_components
from askloom.llm.frames import as_text, sliced_udf
from askloom.llm.matching import (
    SimilarityMeasure,
    confirm_blocks,
    parity_map,
    screen_blocks,
)
from askloom.operators.skew import LookupTable, skew_join
from askloom.session import materialize

# Target number of features per block. Each member also adds a fixed weight, which bounds the members per block.
BLOCK_WEIGHT = 400_000
_MEMBER_WEIGHT = 250
_BLOCKS_PER_TILE_SIDE = 4
_MEMBER_SCHEMA = "block bigint, size bigint, node bigint, label bigint, side bigint"


def _document_key() -> Column:
    """Return a composite key that distinguishes documents even with duplicate ids. It sorts by id, nulls last."""
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id,
        F.xxhash64(as_text("text")).alias("text_hash"),
    )


def _total_weight() -> Column:
    return F.sum(F.col("size") + _MEMBER_WEIGHT)


def _map_blocks(members: DataFrame, func: Callable, schema: str) -> DataFrame:
    return (
        members.repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(func, schema)
    )


def _verify_edges(
    members: DataFrame, texts: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    members_with_text = members.select("block", "size", "node", "label", "side").join(
        texts, "node"
    )
    return _map_blocks(
        members_with_text,
        partial(confirm_blocks, measure=measure),
        "node bigint, other bigint",
    )


def _build_canopies(bucket_members: DataFrame) -> DataFrame:
    """Return ``pivot``, ``node`` and ``size`` for the members of all buckets with more than one node."""
    pivots = bucket_members.groupBy("bucket").agg(
        F.min_by("node", "rank").alias("pivot"), F.count("*").alias("n_nodes")
    )
    shared_buckets = pivots.filter(F.col("n_nodes") > 1).drop("n_nodes")
    return (
        skew_join(bucket_members, shared_buckets, "bucket", spread_by="node")
        .select("pivot", "node", "size")
        .distinct()
    )


def _load_canopy_texts(
    canopies: DataFrame, nodes: DataFrame, docs: DataFrame
) -> DataFrame:
    node_lookup = LookupTable.of(
        nodes.select("node", "identity").join(
            canopies.select("node").distinct(), "node"
        )
    )
    texts = node_lookup.attach(
        docs.select(_document_key().alias("identity"), as_text("text").alias("text")),
        "identity",
    )
    return texts.select("node", "text").distinct()


def _assign_initial_blocks(
    canopies: DataFrame, large_canopies: LookupTable
) -> DataFrame:
    """Hash-partition each canopy into blocks, replicating the pivot to all of them to connect their groups."""
    n_blocks = F.coalesce("n_blocks", F.lit(1))
    hashed_block = F.array(F.pmod(F.xxhash64("pivot", "node"), n_blocks))
    block_numbers = F.when(
        F.col("node") == F.col("pivot"), F.sequence(F.lit(0), n_blocks - 1)
    ).otherwise(hashed_block)
    assigned = large_canopies.attach(canopies, "pivot", "left").withColumn(
        "number", F.explode(block_numbers)
    )
    return assigned.withColumns(
        {
            "block": F.xxhash64("pivot", "number"),
            "label": F.col("node"),
            "side": F.col("node"),
        }
    )


def _build_tiles(members: DataFrame, strip_weight: int) -> DataFrame:
    """Partition each canopy into strips and pair each outer strip with every strip.

    Outer strips hold the members outside the canopy's largest group and are numbered first.
    """
    groups = members.groupBy("pivot", "label").agg(_total_weight().alias("weight"))
    n_outer = F.ceil((F.sum("weight") - F.max("weight")) / strip_weight)
    layouts = groups.groupBy("pivot").agg(
        F.max_by("label", "weight").alias("main"),
        n_outer.alias("n_outer"),
        F.ceil(F.max("weight") / strip_weight).alias("n_inner"),
    )
    is_outer = F.col("label") != F.col("main")
    node_hash = F.xxhash64("node")
    strip = F.when(is_outer, F.pmod(node_hash, "n_outer")).otherwise(
        F.col("n_outer") + F.pmod(node_hash, "n_inner")
    )
    n_partners = F.col("n_outer") + F.when(is_outer, F.col("n_inner")).otherwise(0)
    return (
        LookupTable.of(layouts.filter(F.col("n_outer") > 0))
        .attach(members, "pivot")
        .withColumn("strip", strip)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .select(
            F.xxhash64(
                "pivot", F.least("strip", "partner"), F.greatest("strip", "partner")
            ).alias("block"),
            "size",
            "node",
            "label",
            F.when(F.col("strip") == F.col("partner"), F.col("node"))
            .otherwise(F.col("strip"))
            .alias("side"),
            "parity",
        )
    )


def _find_components(
    canopies: DataFrame, texts: DataFrame, measure: SimilarityMeasure, block_weight: int
) -> DataFrame:
    """Return ``node`` and ``root`` for the connected components of near duplicates that share a canopy."""
    n_blocks = F.least(F.ceil(_total_weight() / block_weight), F.count("*") - 1).alias(
        "n_blocks"
    )
    large_canopies = LookupTable.of(
        canopies.groupBy("pivot").agg(n_blocks).filter(F.col("n_blocks") > 1)
    )
    groups = connected_components(
        _verify_edges(_assign_initial_blocks(canopies, large_canopies), texts, measure)
    )
    if not large_canopies.size:
        return groups

    parity_udf = sliced_udf(
        lambda batch: pa.array(map(parity_map, measure.features(batch)), pa.binary()),
        "binary",
    )
    members = large_canopies.attach(canopies, "pivot", "left_semi")
    member_texts = LookupTable.of(members.select("node").distinct()).attach(
        texts, "node", "left_semi"
    )
    with_parity = member_texts.select("node", parity_udf("text").alias("parity")).join(
        groups, "node", "left"
    )
    labelled = with_parity.select(
        "node", "parity", F.coalesce("root", "node").alias("label")
    )
    tiles = _build_tiles(
        materialize(members.join(labelled, "node")),
        _BLOCKS_PER_TILE_SIDE * block_weight,
    )
    candidates = _map_blocks(
        tiles, partial(screen_blocks, measure=measure), _MEMBER_SCHEMA
    )
    return connected_components(
        _verify_edges(candidates, member_texts, measure), known=groups
    )


def group_near_duplicates(
    docs: DataFrame,
    sketch: Column,
    bucket_func: Callable[[DataFrame], DataFrame],
    measure: SimilarityMeasure,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return each document's key (``identity``), feature count (``size``) and group representative (``keeper``).

    ``sketch`` is a struct of a text's ``size``, its ``signature``, and a ``digest`` that is equal for exact
    duplicates and null for a text that must never match. ``bucket_func`` maps rows of ``node`` and those three
    fields to rows of ``bucket``, ``node``, ``size`` and ``rank``; the lowest-ranked node in a bucket is its
    pivot. The representative is the smallest ``identity`` in a group.
    """
    sketches = materialize(
        docs.select(_document_key().alias("identity"), F.inline(F.array(sketch)))
    )
    digest_groups = sketches.dropna(subset="digest").groupBy(
        "digest", "size", "signature"
    )
    deduplicated = digest_groups.agg(F.min("identity").alias("identity"))
    nodes = materialize(
        deduplicated.withColumn("node", F.monotonically_increasing_id())
    )
    canopies = materialize(_build_canopies(bucket_func(nodes.drop("identity"))))
    groups = _find_components(
        canopies,
        materialize(_load_canopy_texts(canopies, nodes, docs)),
        measure,
        block_weight,
    )

    with_roots = groups.unionByName(
        groups.select(F.col("root").alias("node"), "root").distinct()
    )
    linked_nodes = materialize(
        nodes.select("node", "identity").join(with_roots, "node")
    )
    representatives = linked_nodes.groupBy("root").agg(
        F.min("identity").alias("keeper")
    )
    assignments = skew_join(
        linked_nodes, representatives, "root", spread_by="node"
    ).select("node", "keeper")
    by_digest = nodes.join(assignments, "node", "left").select(
        "digest", F.coalesce("keeper", "identity").alias("keeper")
    )
    grouped = skew_join(
        sketches.drop("signature"), by_digest, "digest", "left", spread_by="identity"
    )
    return grouped.select(
        "identity", "size", F.coalesce("keeper", "identity").alias("keeper")
    )


def group_columns() -> list[Column]:
    """Return the ``component_id`` and ``kept`` columns for the output of ``group_near_duplicates``."""
    component_id = F.col("keeper.doc_id")
    return [
        component_id.alias("component_id"),
        F.col("identity.doc_id").eqNullSafe(component_id).alias("kept"),
    ]


def deduplicate_by_group(docs: DataFrame, grouped: DataFrame) -> DataFrame:
    """Return each group's representative row from ``docs``, unchanged.

    Among rows with the same id and text, the one that sorts first when cast to a string is kept.
    """
    is_representative = (F.col("identity") == F.col("keeper")).alias("is_keeper")
    key_counts = grouped.groupBy("identity", is_representative).count()
    duplicate_keys = LookupTable.of(
        key_counts.filter(~F.col("is_keeper") | (F.col("count") > 1)).drop("count")
    )
    keyed_docs = docs.select(
        _document_key().alias("identity"), F.struct("*").alias("doc")
    )
    deduplicated = duplicate_keys.attach(keyed_docs, "identity", "left_anti")
    repeated_representatives = LookupTable.of(duplicate_keys.table.filter("is_keeper"))
    if repeated_representatives.size:
        duplicates = repeated_representatives.attach(
            keyed_docs, "identity", "left_semi"
        ).groupBy("identity")
        deduplicated = deduplicated.unionByName(
            duplicates.agg(F.min_by("doc", F.col("doc").cast("string")).alias("doc"))
        )
    return deduplicated.select("doc.*")
