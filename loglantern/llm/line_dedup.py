"""Line deduplication by pairwise alignment.

For each shared line, a document is paired with the earliest document containing it, so a line in
n documents produces n - 1 pairs. Each pair is aligned by patience diff on line hashes, and common
blocks are removed from the later document. The text itself is not needed until that final step.

The earliest document containing a line may not contain the surrounding lines. Whole documents,
and the shortest blocks starting or ending at a short line, are therefore hashed and paired too.

There is no document frequency threshold, so duplicate blocks are removed at any corpus size.
A diff preserves line order, so moved or repeated blocks are found by a lookup afterwards.
"""

import struct
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from loglantern.llm import patience
from loglantern.llm.columns import split_lines, strip_whitespace
from loglantern.llm.corpus import (
    DOCUMENT_KEY,
    SOURCE_KEY,
    apply_cuts,
    document_key,
    report_cuts,
)
from loglantern.llm.tasks import map_groups, map_rows
from loglantern.plans.skew import detect_staged_hot_keys, salted_join, with_key_totals
from loglantern.plans.staging import StagedTable, stage, stage_as_table

# Hash seeds for block and whole-document signatures. A line's signature is its line hash.
BLOCK, WHOLE = range(2)

# Spark's ``xxhash64`` of the empty string.
BLANK_LINE_HASH = int.from_bytes(xxh64_digest(b"", 42), signed=True)

SIGNATURES_SCHEMA = "rank bigint, variant bigint, mark bigint"
CUTS_SCHEMA = (
    "rank bigint, variant bigint, removed_lines bigint, "
    "spans array<struct<start: int, end: int>>, source_ranks array<bigint>"
)


@dataclass(frozen=True)
class LineRules:
    """Line deduplication settings. Comparisons ignore leading and trailing whitespace."""

    # Smaller common blocks may be coincidental, so keep them unless they span the later document.
    block_bytes: int = 32


def report(documents: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Return ``doc_id``, cleaned ``text``, ``removed_lines``, ``spans`` and ``source_ids`` per row.

    ``spans`` are byte ranges removed from the original text. Null and blank texts are unchanged.
    Lines repeated only within a document are kept, as are rows with identical id and text.
    """
    return report_cuts(documents, _cuts(documents, rules), "removed_lines")


def deduplicate(documents: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Remove duplicate blocks and drop fully duplicated documents, preserving all columns."""
    return apply_cuts(documents, _cuts(documents, rules))


def _cuts(documents: DataFrame, rules: LineRules) -> StagedTable:
    hashed_docs = stage_as_table(
        documents.select(*document_key(), split_lines("text").alias("lines"))
        .select(
            *DOCUMENT_KEY,
            F.transform("lines", _line_hash).alias("hashes"),
            F.transform("lines", lambda line: F.octet_length(line) + 1).alias("sizes"),
        )
        .dropDuplicates(list(DOCUMENT_KEY))
    ).rows
    pairs = stage(_find_overlapping_pairs(hashed_docs, rules))
    source_docs = hashed_docs.select(*DOCUMENT_KEY, "hashes").toDF(
        *SOURCE_KEY, "hashes"
    )
    paired_sources = salted_join(
        pairs.rows,
        source_docs,
        SOURCE_KEY,
        DOCUMENT_KEY,
        detect_staged_hot_keys(pairs, SOURCE_KEY),
    )
    # A document's own row has a null source_rank, so it sorts before its source rows.
    combined = hashed_docs.withColumn("source_rank", F.lit(None)).unionByName(
        paired_sources.drop("source_variant"), allowMissingColumns=True
    )
    return stage(
        map_groups(
            combined,
            DOCUMENT_KEY,
            ["source_rank"],
            lambda key, rows: _compute_document_cuts(key, rows, rules),
            CUTS_SCHEMA,
        )
    )


def _line_hash(line: Column) -> Column:
    return F.xxhash64(strip_whitespace(line))


def _find_overlapping_pairs(hashed_docs: DataFrame, rules: LineRules) -> DataFrame:
    signatures = stage_as_table(
        map_rows(
            hashed_docs, lambda rows: _iter_signatures(rows, rules), SIGNATURES_SCHEMA
        )
    )
    return (
        with_key_totals(signatures, ["mark"], first=F.min(F.struct(*DOCUMENT_KEY)))
        .filter(F.col("first") != F.struct(*DOCUMENT_KEY))
        .select(*DOCUMENT_KEY, "first.*")
        .toDF(*DOCUMENT_KEY, *SOURCE_KEY)
        .distinct()
    )


def _iter_signatures(rows: Iterator[tuple], rules: LineRules) -> Iterator[tuple]:
    """Yield each document's distinct signatures. Blank documents have none."""
    for *key, hashes, sizes in rows:
        offsets = list(accumulate(sizes, initial=0))
        signatures = set()
        for pos, line in enumerate(hashes):
            if line == BLANK_LINE_HASH:
                continue
            signatures.add(line)
            for start, end in _find_shortest_blocks(offsets, pos, rules):
                if end - start > 1:
                    signatures.add(_block_signature(BLOCK, hashes[start:end]))
        if signatures:
            signatures.add(_block_signature(WHOLE, hashes))
        for signature in signatures:
            yield *key, signature


def _find_shortest_blocks(
    offsets: list[int], pos: int, rules: LineRules
) -> Iterator[tuple[int, int]]:
    """Yield the shortest removable blocks starting or ending at a line (just the line, if long)."""
    end = bisect_right(offsets, offsets[pos] + rules.block_bytes)
    if end < len(offsets):
        yield pos, end
    start = bisect_left(offsets, offsets[pos + 1] - rules.block_bytes) - 1
    if 0 <= start < pos:
        yield start, pos + 1


def _block_signature(kind: int, hashes: list[int]) -> int:
    digest = xxh64_digest(struct.pack(f"<{len(hashes)}q", *hashes), kind)
    return int.from_bytes(digest, signed=True)


def _compute_document_cuts(
    key: tuple, rows: Iterator[tuple], rules: LineRules
) -> Iterator[tuple]:
    """Align a document with each source to find spans to remove. Cost scales with the overlap."""
    hashes, sizes, _ = next(rows)
    offsets = list(accumulate(sizes, initial=0))
    positions_by_hash = defaultdict(list)
    for pos, line in enumerate(hashes):
        positions_by_hash[line].append(pos)
    removed, source_ranks = set(), set()
    for source_hashes, _, source_rank in rows:
        shared = sorted(
            pos
            for line in positions_by_hash.keys() & source_hashes
            for pos in positions_by_hash[line]
        )
        matches = patience.align([hashes[pos] for pos in shared], source_hashes)
        for start, end in _iter_contiguous_blocks(
            [(shared[index], source_pos) for index, source_pos in matches]
        ):
            if offsets[end] - offsets[start] > rules.block_bytes or end - start == len(
                hashes
            ):
                removed.update(range(start, end))
                source_ranks.add(source_rank)
        remaining = [
            pos
            for pos in shared
            if pos not in removed and hashes[pos] != BLANK_LINE_HASH
        ]
        blocks = (
            block
            for pos in remaining
            for block in _find_shortest_blocks(offsets, pos, rules)
        )
        for start, end in _find_shared_blocks(source_hashes, hashes, blocks):
            removed.update(range(start, end))
            source_ranks.add(source_rank)
    if removed:
        # Remove a block's trailing newline too, or its leading newline if the block ends the text.
        spans = [
            (
                (offsets[start], offsets[end])
                if end < len(hashes)
                else (max(offsets[start] - 1, 0), offsets[end] - 1)
            )
            for start, end in _iter_contiguous_blocks(
                [(pos, pos) for pos in sorted(removed)]
            )
        ]
        yield *key, len(removed), spans, sorted(source_ranks)


def _find_shared_blocks(
    source_hashes: list[int], hashes: list[int], blocks: Iterator[tuple[int, int]]
) -> Iterator[tuple[int, int]]:
    """Yield the given ranges of ``hashes`` that occur anywhere in ``source_hashes``."""
    windows_by_length = {}
    for start, end in blocks:
        length = end - start
        if length not in windows_by_length:
            windows_by_length[length] = set(
                zip(*(source_hashes[shift:] for shift in range(length)))
            )
        if tuple(hashes[start:end]) in windows_by_length[length]:
            yield start, end


def _iter_contiguous_blocks(matches: list[patience.Match]) -> Iterator[tuple[int, int]]:
    """Yield the ranges of the first sequence whose matches are consecutive in both sequences."""
    for _, run in groupby(
        enumerate(matches), lambda item: [pos - item[0] for pos in item[1]]
    ):
        positions = [pos for _, (pos, _) in run]
        yield positions[0], positions[-1] + 1
