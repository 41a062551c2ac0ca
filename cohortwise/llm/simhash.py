"""Near-duplicate detection by Hamming distance between SimHash fingerprints (Charikar, 2002).

Only distinct fingerprints are compared, so exact duplicates add no comparisons. Candidates are
bucketed by the anchors of a covering code, which has no false negatives. Skewed anchors are split
into tiles of bounded size, and each task emits a spanning forest instead of every edge it finds.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    split_words,
    flatten_text_bytes,
)
from cohortwise.llm.components import connected_components
from cohortwise.llm.covering_code import replicate_to_anchors
from cohortwise.llm.documents import document_key
from cohortwise.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    make_text_udf,
    rebatch_by_key,
)
from cohortwise.operators.skew import (
    broadcast_if_small,
    keep_first,
    lookup_join,
    nulls_last,
    spread_out,
)
from cohortwise.sources.scratch import ScratchSpace, materialize, workspace

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Each tile compares roughly TILE_SIDE x TILE_SIDE fingerprint pairs.
TILE_SIDE = 256

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], 1, bitorder="little"
)


def fingerprint_texts(
    texts: pa.Array, shingle_words: int = SHINGLE_WORDS
) -> np.ndarray:
    """Compute each text's SimHash (the bitwise majority of its shingle hashes) as an int64."""
    words = split_words(pc.ascii_lower(texts))
    word_offsets = words.offsets.to_numpy()
    n_words = np.diff(word_offsets)
    widths = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - widths + 1, 0)
    text_indices = offsets_to_segment_ids(lengths_to_offsets(n_shingles))
    starts = concat_ranges(word_offsets[:-1], n_shingles)

    text_bytes, byte_offsets = flatten_text_bytes(
        pc.binary_join_element_wise(words.values, "", " ")
    )
    text_bytes, hash_func = text_bytes.tobytes(), xxhash.xxh64_intdigest
    byte_ranges = zip(
        byte_offsets[starts].tolist(),
        (byte_offsets[starts + widths[text_indices]] - 1).tolist(),
    )
    hashes = np.array(
        [hash_func(text_bytes[start:end], HASH_SEED) for start, end in byte_ranges],
        "<u8",
    )

    majority_bits = np.empty((len(texts), 8, 8), bool)
    for byte_index, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        byte_counts = np.bincount(
            text_indices * 256 + byte_values, minlength=256 * len(texts)
        ).reshape(-1, 256)
        majority_bits[:, byte_index] = (
            2 * (byte_counts.astype(float) @ _BYTE_TO_BITS) > n_shingles[:, None]
        )
    return np.packbits(majority_bits, bitorder="little").view("<i8")


def _replicate_fingerprints(max_distance: int, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        replicas = replicate_to_anchors(batch["fingerprint"].to_numpy(), max_distance)
        yield dict(zip(("fingerprint", "anchor", "at_home"), replicas, strict=True))


def _assign_tiles(
    replicas: DataFrame, tile_side: int, scratch: ScratchSpace
) -> DataFrame:
    """Assign each anchor's replicas to tiles, where ``at_home`` rows are compared with all rows.

    A small anchor uses a single tile. For a skewed anchor, ``at_home`` fingerprints are hashed to
    grid rows and all fingerprints to grid columns, so every candidate pair shares a tile.
    """
    skewed_anchors = scratch.table(
        replicas.groupBy("anchor")
        .agg(
            F.greatest(F.ceil(F.count_if("at_home") / tile_side), F.lit(1)).alias(
                "rows"
            ),
            F.ceil(F.count("*") / tile_side).alias("columns"),
        )
        .filter(F.col("columns") > 1)
    )

    def make_assignment(row: Column, column: Column, at_home: Column) -> Column:
        return F.struct(
            F.xxhash64("anchor", row, column).alias("tile"), at_home.alias("at_home")
        )

    def grid_indices(axis: str) -> Column:
        return F.sequence(F.lit(0), F.col(axis) - 1)

    grid_row, grid_column = (
        F.pmod(F.xxhash64("fingerprint"), axis) for axis in ("rows", "columns")
    )
    candidate_tiles = F.transform(
        grid_indices("rows"),
        lambda row: make_assignment(row, grid_column, F.lit(False)),
    )
    probe_tiles = F.transform(
        grid_indices("columns"),
        lambda column: make_assignment(grid_row, column, F.lit(True)),
    )
    single_tile = F.array(F.struct(F.col("anchor").alias("tile"), "at_home"))
    assignments = (
        F.when(F.col("rows").isNull(), single_tile)
        .when(F.col("at_home"), F.concat(probe_tiles, candidate_tiles))
        .otherwise(candidate_tiles)
    )
    with_grid_size = replicas.join(broadcast_if_small(skewed_anchors), "anchor", "left")
    return with_grid_size.select("fingerprint", F.inline(assignments))


def _build_spanning_forest(left: np.ndarray, right: np.ndarray) -> Columns:
    """Reduce the edges to at most one per node while preserving connected components."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    has_parent = nodes[roots] != nodes
    return {"left": nodes[has_parent], "right": nodes[roots][has_parent]}


def _compare_within_tiles(max_distance: int, batches: Batches) -> Iterator[Columns]:
    for batch in rebatch_by_key(batches, "tile"):
        tiles = batch["tile"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        at_home = batch["at_home"].to_numpy(zero_copy_only=False)
        starts = np.searchsorted(tiles, tiles[at_home])
        sizes = np.searchsorted(tiles, tiles[at_home], "right") - starts
        probes = np.repeat(fingerprints[at_home], sizes)
        candidates = fingerprints[concat_ranges(starts, sizes)]
        distances = np.bitwise_count((probes ^ candidates).view(np.uint64))
        # Matches are replicated to each other's home anchor, so one direction is enough.
        is_match = (distances <= max_distance) & (probes < candidates)
        yield _build_spanning_forest(probes[is_match], candidates[is_match])


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Map each matched ``fingerprint`` to its ``group``, the minimum of its connected component."""
    distinct = fingerprints.select("fingerprint").distinct()
    schema = "fingerprint bigint, anchor bigint, at_home boolean"
    with workspace(fingerprints.sparkSession, "anchors") as scratch:
        repartitioned = spread_out(scratch.table(distinct), ["fingerprint"])
        replicas = map_batches(
            repartitioned, partial(_replicate_fingerprints, max_distance), schema
        )
        tiles = (
            _assign_tiles(replicas, tile_side, scratch)
            .repartition("tile")
            .sortWithinPartitions("tile")
        )
        edges = map_batches(
            tiles,
            partial(_compare_within_tiles, max_distance),
            "left bigint, right bigint",
        )
        return connected_components(edges).toDF("fingerprint", "group")


def _assign_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``document``, ``fingerprint`` and ``group`` for each input row."""
    spark = documents.sparkSession
    simhash_udf = make_text_udf(
        spark, partial(fingerprint_texts, shingle_words=shingle_words), "long"
    )
    fingerprints = documents.select(
        document_key(documents), simhash_udf("text").alias("fingerprint")
    )
    with workspace(spark, "fingerprints") as scratch:
        fingerprints = scratch.table(fingerprints)
        groups = cluster_fingerprints(fingerprints, max_distance)
        joined = lookup_join(fingerprints, groups, "fingerprint", "left")
        return materialize(
            joined.withColumn("group", F.coalesce("group", "fingerprint")), "groups"
        )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, the hex ``fingerprint`` and ``component_id`` for each input row.

    Text is split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words``
    consecutive words, or the whole text if shorter. Texts match if their fingerprints differ in at
    most ``max_distance`` bits, and ``component_id`` is the lowest id in the connected component.

    Null or empty text has fingerprint 0 and is matched normally. Duplicate input rows are
    preserved. Rows with a null id are also matched normally; a group with only null ids has a null
    ``component_id``. Other columns are ignored.
    """
    grouped = _assign_duplicate_groups(documents, shingle_words, max_distance)
    component_ids = grouped.groupBy("group").agg(
        F.min("document.doc_id").alias("component_id")
    )
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return lookup_join(grouped, component_ids, "group").select(
        "document.doc_id", hex_fingerprint, "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the lowest-id row, with all its columns, from each ``near_duplicate_groups`` group.

    Null ids sort last. Ties on id are broken arbitrarily but deterministically.
    """
    grouped = _assign_duplicate_groups(documents, shingle_words, max_distance)
    representatives = keep_first(
        grouped, ["group"], nulls_last("document.doc_id", "document.text_hash")
    )
    keyed_rows = documents.select(document_key(documents), F.struct("*").alias("row"))
    # Deduplicate by document key first so that the join reuses this shuffle of the texts.
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    deduplicated = keep_first(keyed_rows, ["document"], [tiebreaker])
    return deduplicated.join(representatives, "document", "semi").select("row.*")
