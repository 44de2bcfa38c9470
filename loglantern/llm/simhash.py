"""Near-duplicate detection using SimHash and an exact Hamming distance search.

Fingerprints are deduplicated before the search. Each distinct fingerprint is indexed under every
partition of its bits and probes those partitions according to the ``pigeonhole`` plan. Skewed
buckets are split into tiles of bounded size, and each tile emits only a spanning forest of its
verified edges, so no group is ever expanded into all its pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from loglantern.llm.corpus import DOCUMENT_KEY, document_key, join_document_results
from loglantern.llm.pigeonhole import BITS, plan_probes
from loglantern.llm.tasks import map_batches, map_groups, map_texts
from loglantern.plans.graphs import connected_components
from loglantern.plans.skew import lookup_join, with_key_totals
from loglantern.plans.staging import StagedTable, stage, stage_as_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42

SHINGLE_BATCH_SIZE = 1 << 15

# Approximate per-tile limit, applied separately to indexed fingerprints and to probes.
TILE_SIDE = 1024


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in over half of the shingles' XXH64.

    Words are split on ASCII whitespace and A-Z is lowercased. Text shorter than a shingle is
    treated as a single shingle. Null or blank text has a fingerprint of zero.
    """
    return map_texts(
        text, partial(_compute_simhash, shingle_words=shingle_words), "bigint"
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, hex ``fingerprint`` and ``component_id`` of each input row.

    ``component_id`` is the smallest id reachable through fingerprints at most ``max_distance``
    bits apart. It is null only if every id in the component is null.
    """
    components = _assign_components(documents, shingle_words, max_distance)
    return with_key_totals(
        components, ["component"], component_id=F.min("doc_id")
    ).select(
        "doc_id",
        F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def deduplicate(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row, with all columns, for the first document in each group of near duplicates."""
    components = _assign_components(documents, shingle_words, max_distance)
    is_first = F.struct(*DOCUMENT_KEY) == F.col("first")
    duplicates = stage(
        with_key_totals(
            components,
            ["component"],
            first=F.min(F.struct(*DOCUMENT_KEY)),
            size=F.count("*"),
        )
        .filter(F.col("size") > 1)
        .groupBy(*DOCUMENT_KEY, is_first.alias("stays"))
        .count()
        .filter(~F.col("stays") | (F.col("count") > 1))
        .drop("count"),
        repeated=F.bool_or("stays"),
    )
    flagged_df = join_document_results(documents, duplicates)
    unique_df = flagged_df.filter("stays IS NULL").select("row")
    if not duplicates.measures["repeated"]:
        return unique_df.select("row.*")
    deduped_df = (
        flagged_df.filter("stays")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.min_by("row", F.xxhash64(F.to_json("row"))))
    )
    return unique_df.union(deduped_df.drop(*DOCUMENT_KEY)).select("row.*")


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> StagedTable:
    """Return each row's id, key, fingerprint (as ``node``) and connected ``component`` label."""
    node = fingerprint("text", shingle_words).alias("node")
    fingerprints = stage_as_table(documents.select("doc_id", *document_key(), node))
    edges = find_spanning_edges(
        fingerprints.rows.select(F.col("node").alias("fingerprint")), max_distance
    )
    labelled_df = lookup_join(
        fingerprints.rows,
        connected_components(edges),
        ["node"],
        DOCUMENT_KEY,
        "left",
        fingerprints.count,
    )
    return stage(labelled_df.withColumn("component", F.coalesce("component", "node")))


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    partitions: int | None = None,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return ``(source, target)`` edges that span each group of near-duplicate fingerprints.

    They give the same connected components as linking every pair within ``max_distance`` bits.
    """
    distinct = stage(fingerprints.select("fingerprint").distinct())
    plan = plan_probes(distinct, max_distance, partitions)
    entries = map_batches(
        distinct.rows,
        lambda batch: plan.entries(batch["fingerprint"].to_numpy()),
        "bucket bigint, fingerprint bigint, is_probe boolean",
    )
    return map_groups(
        _assign_tiles(entries, tile_side),
        ["bucket", "tile"],
        [],
        lambda _, rows: _verify_tile(rows, max_distance),
        "source bigint, target bigint",
    )


def _assign_tiles(entries: DataFrame, tile_side: int) -> DataFrame:
    """Add a ``tile`` column that splits each skewed bucket into a grid.

    Each probe shares exactly one tile with each indexed fingerprint in its bucket.
    """
    skewed_buckets = stage(
        entries.groupBy("bucket")
        .agg(
            F.ceil(F.count_if(~F.col("is_probe")) / tile_side).alias("columns"),
            F.ceil(F.count_if("is_probe") / tile_side).alias("rows"),
        )
        .filter(F.greatest("columns", "rows") > 1)
    )
    if not skewed_buckets.count:
        return entries.withColumn("tile", F.lit(0))
    num_columns, num_rows = (F.greatest(name, F.lit(1)) for name in ("columns", "rows"))
    salt = F.xxhash64("fingerprint")
    row_start = F.pmod(salt, num_rows) * num_columns
    tiles = F.when(
        F.col("is_probe"), F.sequence(row_start, row_start + num_columns - 1)
    ).otherwise(
        F.sequence(F.pmod(salt, num_columns), num_rows * num_columns - 1, num_columns)
    )
    joined_df = lookup_join(
        entries, skewed_buckets, ["bucket"], ["fingerprint"], "left"
    )
    return joined_df.select(*entries.columns, F.explode(tiles).alias("tile"))


def _verify_tile(
    entries: Iterator[tuple[int, bool]], max_distance: int
) -> list[tuple[int, int]]:
    sides = ([], [])
    for value, is_probe in entries:
        sides[is_probe].append(value)
    if not all(sides) or min(sides[0]) >= max(sides[1]):
        return []
    indexed = np.array(sides[0], np.int64)
    probes = np.array(sides[1], np.int64)[:, None]
    # Every fingerprint finds all its neighbours, so only the larger of a pair needs to emit the edge.
    distances = np.bitwise_count((probes ^ indexed).view(np.uint64))
    is_match = (distances <= max_distance) & (indexed < probes)
    probe_idx, match_idx = is_match.nonzero()
    return (
        _build_star_edges(probes[probe_idx, 0], indexed[match_idx])
        if len(probe_idx)
        else []
    )


def _build_star_edges(
    sources: np.ndarray, targets: np.ndarray
) -> list[tuple[int, int]]:
    """Return an edge from each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique([sources, targets], return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        endpoints = roots[endpoints]
    is_leaf = roots != np.arange(len(nodes))
    return list(zip(nodes[is_leaf].tolist(), nodes[roots[is_leaf]].tolist()))
