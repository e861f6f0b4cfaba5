"""Near-duplicate detection using an exact self-join in the metric space of shingle sets.

Each region is partitioned into Voronoi cells around pivots. Documents within a cell's triangle-inequality window
are replicated into it, and large cells are partitioned recursively. The remaining cells are joined exactly, in
tiles. No match is missed, but only enough edges to connect each group are written.

Unrelated documents are all at distance 1 from each other, so pivots sampled from the whole corpus cannot separate
them. The initial regions therefore come from an inverted index: for each rare shingle, one document containing it
is selected as a pivot, and each document is assigned to the regions of its rare shingles' pivots.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from adloom.llm.columns import (
    left_join_as_struct,
    broadcast_if_small,
    document_key_columns,
    sliced_udf,
    unique_column_name,
)
from adloom.llm.corpus_counts import (
    Block,
    count_corpus_words,
    key_mask,
    map_with_totals,
    materialize_blocks,
)
from adloom.llm.kernels.arrays import flatten_lists, list_array, run_offsets, run_sums
from adloom.llm.kernels.shingles import JaccardSpace, ShingleSets
from adloom.llm.kernels.words import split_words
from adloom.llm.tiles import TILE_KEY, assign_tiles, map_groups, get_tile_block_indices
from adloom.operators.graph import connected_components
from adloom.operators.joins import lookup_join
from adloom.sources.scratch import materialize, release, scratch_scope

# Block size limits, in documents and in shingles. Each task compares one block with another.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 256, 1_000_000
PIVOT_CANDIDATES = 32
# A region is partitioned again only if its load is at most this fraction of its parent's.
MIN_SHRINK_RATIO = 0.9

_PROFILE_SCHEMA = "doc_id long, text_hash long, n_shingles long, node binary, rarity float, prefix array<long>"
_CELL_SCHEMA = """
    parent long, pivot binary, node binary, is_linked boolean, rarity float, load double, reach double, limit double
"""


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Transitively group documents whose shingle sets have a Jaccard similarity of at least ``similarity``.

    Text is split on ASCII whitespace, A to Z are lowercased, and shingles are compared by 64-bit hash. A text with
    fewer than ``shingle_words`` words forms a single shingle. Returns one row per input row with ``doc_id``,
    ``text_hash`` (which distinguishes rows with the same id), ``n_shingles``, ``component_id`` (the group's smallest
    id), ``component_size`` and ``is_first`` (true for the group's first row, ordered by id and then hash).

    * Null or blank texts have no shingles and never match. Long texts are not truncated.
    * The threshold is inclusive. Duplicate rows match each other and get the same result.
    * ``component_id`` is null only if all ids in the group are null. Rows that share an id are separate documents.
    * Other columns are ignored, and empty input returns an empty result.
    """
    if not 0 < similarity <= 1 or shingle_words < 1:
        raise ValueError(
            "the similarity must be above 0 and at most 1, and a shingle needs a word"
        )
    threshold = Fraction(similarity).limit_denominator(10**6)
    texts = docs.select(col("doc_id").cast("long"), "text").withColumns(
        document_key_columns()
    )
    with scratch_scope() as persist_result:
        profiles = _build_shingle_profiles(texts, shingle_words, threshold)
        regions = _build_initial_regions(profiles)
        edges = _find_region_edges(
            regions,
            _get_shingle_sets(regions, profiles, texts, shingle_words),
            threshold,
        )
        labeled = lookup_join(profiles, connected_components(edges), "node")
        component = coalesce("component", "node").alias("component")
        rows = persist_result(
            labeled.select("doc_id", "text_hash", "n_shingles", component)
        )

    sort_key = struct(col("doc_id").isNull(), "doc_id", "text_hash")
    groups = rows.dropna(subset="component").groupBy("component")
    group_stats = groups.agg(F.min(sort_key).alias("first"), count("*").alias("size"))
    first_key = coalesce("first", sort_key)
    return lookup_join(rows, group_stats.filter("size > 1"), "component").select(
        "doc_id",
        "text_hash",
        "n_shingles",
        first_key["doc_id"].alias("component_id"),
        coalesce("size", lit(1)).alias("component_size"),
        (first_key == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep only the first row of each group from ``find_near_duplicate_groups``, preserving all columns."""
    duplicates = find_near_duplicate_groups(docs, shingle_words, similarity).filter(
        "component_size > 1"
    )
    key_counts = duplicates.groupBy("doc_id", "text_hash", "is_first").count()
    duplicate_keys = materialize(key_counts.filter("NOT is_first OR count > 1"))
    marker_col = unique_column_name(docs, "_verdict")
    marked = left_join_as_struct(
        docs, broadcast_if_small(duplicate_keys), document_key_columns(), marker_col
    )
    deduplicated = marked.filter(col(marker_col).isNull())
    if not duplicate_keys.filter("is_first").isEmpty():
        deduplicated = deduplicated.union(
            marked.filter(col(marker_col)["is_first"]).dropDuplicates([marker_col])
        )
    return deduplicated.drop(marker_col)


def _build_shingle_profiles(
    texts: DataFrame, shingle_words: int, similarity: Fraction
) -> DataFrame:
    """Compute each row's shingle set fingerprint (``node``), shared rare shingles (``prefix``) and ``rarity``."""
    blocks = materialize_blocks(texts)
    expected_keys = count_corpus_words(blocks)
    # Truncated hashes are safe: counts only determine shingle order, and the join is exact under any order.
    mask = key_mask(expected_keys, spare_bits=8)

    def count_shingles(block: Block) -> tuple[np.ndarray, np.ndarray]:
        keys = np.sort(
            ShingleSets.of(block.hashes, block.offsets, shingle_words).values & mask
        )
        runs = run_offsets(keys)
        return keys[runs[:-1]], np.diff(runs)

    def profile_block(block: Block, totals: np.ndarray) -> pa.Table:
        sets = ShingleSets.of(block.hashes, block.offsets, shingle_words)
        frequencies = totals[np.unique(sets.values & mask, return_inverse=True)[1]]
        prefixes = sets.shared_prefixes(frequencies, similarity)
        return pa.table(
            {
                "doc_id": block.rows["doc_id"],
                "text_hash": block.rows["text_hash"],
                "n_shingles": sets.sizes(),
                "node": sets.fingerprints(),
                "rarity": (
                    run_sums(1 / frequencies, sets.offsets)
                    / np.maximum(sets.sizes(), 1)
                ).astype(np.float32),
                "prefix": list_array(prefixes.values.view(np.int64), prefixes.offsets),
            }
        )

    profiles = materialize(
        map_with_totals(
            blocks, [count_shingles], profile_block, _PROFILE_SCHEMA, expected_keys
        )
    )
    release(blocks)
    return profiles


def _build_initial_regions(profiles: DataFrame) -> DataFrame:
    """Assign distinct shingle sets to regions so that every matching pair shares at least one region.

    Each shingle's pivot is the set with the lowest rarity that contains it. Among near-duplicates, that set is the
    closest to the common original, so most of them share one region and match its pivot.
    """
    load = greatest(col("n_shingles") / BLOCK_SHINGLES, lit(1 / BLOCK_DOCUMENTS)).alias(
        "load"
    )
    postings = profiles.select(
        "node", "rarity", load, explode("prefix").alias("shingle")
    )
    pivots = materialize(
        postings.withColumn("name", xxhash64("node"))
        .groupBy("shingle")
        .agg(
            min_by("name", "rarity").alias("region"),
            (F.min("name") < F.max("name")).alias("is_shared"),
        )
        .filter("is_shared")
    )
    members = lookup_join(postings, pivots, "shingle", "inner")
    regions = materialize(members.select("region", "node", "rarity", "load").distinct())
    release(pivots)
    return regions


def _get_shingle_sets(
    regions: DataFrame, profiles: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute the ``shingles`` of each ``node`` in a region from one representative document."""

    def compute_shingles(batch: pa.Array) -> pa.Array:
        words = split_words(batch)
        sets = ShingleSets.of(words.hashes(), words.offsets, shingle_words)
        return list_array(sets.values.view(np.int64), sets.offsets)

    sources = profiles.groupBy("node").agg(
        F.min(struct("doc_id", "text_hash")).alias("source")
    )
    source_keys = materialize(
        sources.join(regions, "node", "semi").select("node", "source.*")
    )
    matched = left_join_as_struct(
        texts, broadcast_if_small(source_keys), document_key_columns(), "wanted"
    ).dropna(subset="wanted")
    node_texts = matched.select("wanted.node", "text").dropDuplicates(["node"])
    sets = materialize(
        node_texts.select(
            "node",
            sliced_udf(compute_shingles, "array<long>")("text").alias("shingles"),
        )
    )
    release(source_keys)
    return sets


def _find_region_edges(
    regions: DataFrame, sets: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return enough edges (``a``, ``b``) to connect all matching sets within each region."""
    # This initial radius keeps documents that share no shingles with a pivot outside its window.
    pending = regions.withColumn("reach", lit(float(similarity) / 2))
    levels, leaf_cells = [], []
    while not levels or not pending.isEmpty():
        levels.append(cells := materialize(_cut(pending, sets, similarity)))
        total_load = F.sum("load")
        large_regions = cells.groupBy("region").agg(
            ((total_load > 1) & (total_load <= F.max("limit"))).alias("is_large")
        )
        large_regions = materialize(large_regions.filter("is_large").select("region"))
        leaf_cells.append(lookup_join(cells, large_regions, "region", "anti"))
        pending = lookup_join(cells, large_regions, "region", "semi").select(
            "region", "node", "rarity", "load", "reach"
        )

    pivot_group = when(col("is_linked"), lit(1)).alias("clan")
    members = reduce(DataFrame.union, leaf_cells).select(
        col("region").alias("group"), "node", pivot_group, "load"
    )

    def join_tile(tile: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        indices = np.arange(tile.num_rows)
        matches_pivot = tile["clan"].is_valid().to_numpy(zero_copy_only=False)
        initial_labels = np.where(matches_pivot, matches_pivot.argmax(), indices)
        labels = _build_jaccard_space(tile, similarity).connect(
            *get_tile_block_indices(tile), initial_labels
        )
        merged = np.flatnonzero((labels != indices) & (initial_labels == indices))
        yield pa.record_batch(
            {"a": tile["node"].take(merged), "b": tile["node"].take(labels[merged])}
        )

    tiles = assign_tiles(members).join(sets, "node")
    pivot_edges = (
        reduce(DataFrame.union, levels)
        .filter("is_linked AND node <> pivot")
        .select("node", "pivot")
    )
    return map_groups(
        tiles, TILE_KEY, ["block", "node"], join_tile, "a binary, b binary"
    ).union(pivot_edges)


def _cut(members: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Partition each region into Voronoi cells.

    Large regions are split across tasks, with the pivot candidates replicated to every task.
    """
    center = F.min(struct("rarity", "node"))["node"].alias("centre")
    region_stats = members.groupBy("region").agg(
        count("*").alias("rows"), F.sum("load").alias("total"), center
    )
    sample_hash = xxhash64("region", "node")
    num_partitions = ceil("total")
    is_candidate = (col("node") == col("centre")) | (
        pmod(sample_hash, "rows") < PIVOT_CANDIDATES
    )
    target_partitions = when(
        is_candidate, sequence(lit(0), num_partitions - 1)
    ).otherwise(array("own_part"))
    partitioned = (
        lookup_join(members, materialize(region_stats), "region", "inner")
        .withColumns(
            {
                "is_candidate": is_candidate,
                "own_part": pmod(xxhash64("node"), num_partitions),
            }
        )
        .withColumn("part", explode(target_partitions))
        .withColumns(
            {
                "is_own": col("part") == col("own_part"),
                "limit": col("total") * MIN_SHRINK_RATIO,
            }
        )
        .drop("rows", "total", "centre", "own_part")
    )

    def assign_cells(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        is_candidate, is_own = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("is_candidate", "is_own")
        )
        radius = batch["reach"][0].as_py()
        metadata = batch.drop_columns(["shingles"])
        for pivot, indices, is_linked in _build_jaccard_space(
            batch, similarity
        ).voronoi_cells(np.flatnonzero(is_candidate), radius):
            if len(rows := metadata.take(indices[is_own[indices]])):
                yield pa.record_batch(
                    {
                        "parent": rows["region"],
                        "pivot": batch["node"].take(
                            pa.array([pivot] * len(rows), pa.int64())
                        ),
                        "node": rows["node"],
                        "is_linked": is_linked[is_own[indices]],
                        "rarity": rows["rarity"],
                        "load": rows["load"],
                        "reach": np.full(
                            len(rows), radius if pivot is None else radius / 2
                        ),
                        "limit": rows["limit"],
                    }
                )

    cells = map_groups(
        partitioned.join(sets, "node"),
        ["region", "part"],
        ["rarity", "node"],
        assign_cells,
        _CELL_SCHEMA,
    )
    return cells.withColumn("region", xxhash64("parent", "pivot")).drop("parent")


def _build_jaccard_space(rows: pa.RecordBatch, similarity: Fraction) -> JaccardSpace:
    return JaccardSpace(ShingleSets(*flatten_lists(rows["shingles"])), similarity)
