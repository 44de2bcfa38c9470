"""Remove exact and near-duplicate passages across documents using collinear chaining.

Every word n-gram is a seed, because edits may leave only one intact. Each seed is matched to its
first occurrence in the corpus, so a passage in n documents gives n - 1 sets of matches. Matches
between two documents are chained, and every chain, however short, is aligned word by word and
extended. Aligned passages that meet the minimum length are removed from the later document.

If a fragment of a passage occurs first, its seeds match the fragment instead of the full copies.
A second pass therefore matches shared seeds outside the removed passages against all other earlier
documents that contain them. After that, no full-length exact duplicate is intact in two documents.

Both passes work on contiguous runs of matches, so a copied span costs a few rows, not one per word.
"""

from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import groupby
from math import ceil
from operator import itemgetter
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglantern.llm.chaining import (
    WORDS_PER_EDIT,
    align_chain,
    find_collinear_chains,
    extend_anchors,
)
from loglantern.llm.corpus import (
    DOCUMENT_KEY,
    apply_cuts,
    document_key,
    id_of,
    join_to_texts,
    report_cuts,
)
from loglantern.llm.holders import GUEST, SEEKS, CandidateSearch
from loglantern.llm.seeds import RUNS_SCHEMA, WORD_BYTES, find_shared_runs
from loglantern.llm.tasks import map_groups, map_rows, map_texts
from loglantern.plans.skew import detect_staged_hot_keys, salted_join, with_key_totals
from loglantern.plans.staging import (
    StagedTable,
    scratch_folder,
    stage,
    stage_as_table,
    stage_by_key,
)
from loglantern.session import session_settings

# Every step writes its output to the shared folder, so later steps never need its shuffle files.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Seeds are larger than their texts, so they are split by hash and shuffled in up to this many rounds.
SEED_ROUNDS = 4
LEAST_SEEDS_PER_TURN = 1 << 20

# Context words around matches are also shuffled in rounds. Each round shuffles as many words as
# the corpus has or this many bytes, whichever is larger.
LEAST_BYTES_PER_TURN = 1 << 26
PREFILTER_BATCH_BYTES = 1 << 22

# The second pass groups runs by the region where their seeds first occur, with one mask bit per seed.
REGION_KEY = ("source", "region")
REGION_SEEDS = 64
# In a skewed region, queries (uncut runs, or "seekers") are split into tiles and candidates
# ("holders") into bands. Each tile-band pair is a separate cell. A band has several candidates for
# each query that must be replicated to it.
SEEKERS_PER_TASK = 1 << 16
LEAST_HOLDERS_PER_TASK = 1 << 12
CANDIDATES_PER_QUERY = 4

CHAINS_SCHEMA = "number bigint, source bigint, source_start int, source_end int, sizes binary, anchors binary"
SEGMENTS_SCHEMA = (
    "number bigint, position int, source bigint, region int, offset int, length int, "
    "uncut boolean, fresh boolean"
)
REMATCHES_SCHEMA = f"{RUNS_SCHEMA}, back int, onward int"
PASSAGES_SCHEMA = (
    "number bigint, rank bigint, variant bigint, source_rank bigint, "
    "first_word int, end_word int, edits int, start int, end int"
)


@dataclass(frozen=True)
class PassageRules:
    """Thresholds for duplicate passages. Words are split on ASCII whitespace and not normalized."""

    min_words: int = 50
    seed_words: int = 6

    def __post_init__(self) -> None:
        if not 1 <= self.seed_words <= self.min_words - self.edits:
            raise ValueError(
                f"{self.min_words} words leave no room for seeds of {self.seed_words}"
            )

    @property
    def edits(self) -> int:
        """Maximum number of edits allowed in a minimum-length passage."""
        return self.min_words // WORDS_PER_EDIT

    @property
    def margin(self) -> int:
        """Number of context words available to an alignment beyond its outermost anchors."""
        return 2 * self.min_words


def find_repeated_passages(
    documents: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return each repeated passage's ``doc_id``, ``source_id``, word range, ``edits`` and byte range."""
    id_columns = id_of(F.col("rank")).alias("doc_id"), id_of(
        F.col("source_rank")
    ).alias("source_id")
    span_columns = "first_word", "end_word", "edits", "start", "end"
    return _find_passages(documents, rules).select(*id_columns, *span_columns)


def report(documents: DataFrame, rules: PassageRules = PassageRules()) -> DataFrame:
    """Return ``doc_id``, remaining ``text``, ``removed_words``, ``spans`` and ``source_ids`` per row.

    ``spans`` are the byte ranges removed from the original text. Null and short texts are unchanged.
    Passages repeated only within one document are kept, as are rows that duplicate both id and text.
    """
    return report_cuts(
        documents, _merge_passages(_find_passages(documents, rules)), "removed_words"
    )


def deduplicate(
    documents: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Remove repeated passages, preserving all columns. Fully duplicated documents are dropped."""
    return apply_cuts(documents, _merge_passages(_find_passages(documents, rules)))


def _find_passages(documents: DataFrame, rules: PassageRules) -> DataFrame:
    with session_settings(documents.sparkSession, SHUFFLE_CLEANUP_CONF):
        return _search(documents, rules)


def _search(documents: DataFrame, rules: PassageRules) -> DataFrame:
    words = _index_document_words(documents)
    max_words = words.size_bytes // WORD_BYTES
    num_rounds = max(1, min(SEED_ROUNDS, max_words // LEAST_SEEDS_PER_TURN))
    # A text shorter than the minimum passage can still be the source of a passage with insertions.
    is_long_enough = F.length("words") >= (rules.min_words - rules.edits) * WORD_BYTES
    runs = find_shared_runs(
        words.rows.filter(is_long_enough), max_words, rules.seed_words, num_rounds
    ).rows
    passages = _aligned(_build_chains(runs, rules), words, rules, skip_covered=True)

    missed_chains = _build_chains(
        _rematch_uncovered_seeds(runs, passages, words, rules), rules
    )
    if not missed_chains.count:
        return passages
    return passages.union(_aligned(missed_chains, words, rules, skip_covered=False))


def _index_document_words(documents: DataFrame) -> StagedTable:
    """Stage each distinct document's word hashes, layout and ``number`` in ``DOCUMENT_KEY`` order.

    The table is partitioned by ``number``, the lookup key in every round of both passes.
    """
    hashed_words = map_texts(
        "text", _hash_words_with_layout, "struct<words: binary, layout: binary>"
    )
    numbered_df = (
        documents.select(*document_key(), "text")
        .repartitionByRange(*DOCUMENT_KEY)
        .dropDuplicates(list(DOCUMENT_KEY))
        .sortWithinPartitions(*DOCUMENT_KEY)
        .select(*DOCUMENT_KEY, hashed_words.alias("row"))
        .select(F.monotonically_increasing_id().alias("number"), *DOCUMENT_KEY, "row.*")
    )
    with scratch_folder(documents.sparkSession) as folder:
        staged_df = stage_as_table(numbered_df, folder).rows
        # Spark has already scaled the number of range partitions (one file each) to the corpus size.
        return stage_by_key(staged_df, "number", max(1, len(staged_df.inputFiles())))


def _apply_in_rounds(
    table: StagedTable,
    key: Column,
    shuffled_words: int,
    words: StagedTable,
    step: Callable[[StagedTable], DataFrame],
) -> DataFrame:
    """Apply ``step``, which shuffles ``shuffled_words`` words in total, to one table subset per round."""
    num_rounds = max(
        1,
        ceil(shuffled_words * WORD_BYTES / max(words.size_bytes, LEAST_BYTES_PER_TURN)),
    )

    def run_round(round_idx: int) -> DataFrame:
        subset = table.rows.filter(F.pmod(key, F.lit(num_rounds)) == round_idx)
        return stage(
            step(replace(table, rows=subset, count=table.count // num_rounds))
        ).rows

    return reduce(lambda acc, df: acc.union(df), map(run_round, range(num_rounds)))


def _build_chains(runs: DataFrame, rules: PassageRules) -> StagedTable:
    cross_doc_runs = runs.filter(F.col("number") != F.col("source"))
    chain_fn = partial(_chain_pair, rules=rules)
    sort_columns = ["position", "source_position"]
    return stage_as_table(
        map_groups(
            cross_doc_runs, ["number", "source"], sort_columns, chain_fn, CHAINS_SCHEMA
        ),
        words=F.zeroifnull(F.sum(F.col("source_end") - F.col("source_start"))),
    )


def _rematch_uncovered_seeds(
    runs: DataFrame, passages: DataFrame, words: StagedTable, rules: PassageRules
) -> DataFrame:
    """Match each seed outside ``passages`` to its other occurrences that extend into a passage."""
    segments = _select_candidate_segments(runs, passages, rules)
    search = CandidateSearch(rules.seed_words, rules.min_words, rules.margin)
    left_margin = F.least("position", F.lit(rules.margin))
    context_size = left_margin + F.col("length") - 1 + rules.seed_words + rules.margin
    context = F.col("words").substr(
        (F.col("position") - left_margin) * WORD_BYTES + 1, context_size * WORD_BYTES
    )
    query_flag = F.col("role").bitwiseAND(SEEKS)
    group_keys = [*REGION_KEY, "cell"]
    segment_columns = ["role", "fresh", "number", "position", "offset", "length"]

    def rematch(subset: StagedTable) -> DataFrame:
        doc_numbers = stage(subset.rows.select("number").distinct())
        texts = join_to_texts(
            words.rows.select("number", "words"), doc_numbers, ["number"], "inner"
        )
        sorted_df = (
            texts.join(subset.rows.hint("merge"), "number")
            .select(
                *group_keys,
                *segment_columns,
                left_margin.alias("at"),
                context.alias("context"),
            )
            .repartition(*group_keys)
            .sortWithinPartitions(*group_keys, query_flag.desc(), "number", "position")
        )
        return map_rows(sorted_df, search.matches, REMATCHES_SCHEMA)

    matches = _apply_in_rounds(
        segments, F.xxhash64(*group_keys), segments.measures["words"], words, rematch
    )
    return _filter_extending_matches(matches)


def _filter_extending_matches(matches: DataFrame) -> DataFrame:
    """Keep matches that extend further left or right than the seed's earlier matches in all bands."""
    window = Window.partitionBy("number", "position").orderBy(
        "source", "source_position"
    )
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    directions = "back", "onward"
    extends_left, extends_right = (
        F.col(name) > F.zeroifnull(F.max(name).over(preceding)) for name in directions
    )
    return (
        matches.withColumn("adds", extends_left | extends_right)
        .filter("adds")
        .drop("adds", *directions)
    )


def _select_candidate_segments(
    runs: DataFrame, passages: DataFrame, rules: PassageRules
) -> StagedTable:
    """Select run segments that are uncut or may share a seed with a later uncut segment."""
    length = (F.col("end_word") - F.col("first_word")).alias("length")
    cuts = passages.select("number", F.col("first_word").alias("position"), length)
    events = runs.unionByName(
        cuts.withColumn("repeats", F.lit(1)), allowMissingColumns=True
    )
    split_fn = partial(_split_runs, rules=rules)
    segments = map_groups(events, ["number"], ["position"], split_fn, SEGMENTS_SCHEMA)

    number, is_uncut = F.col("number"), F.col("uncut")
    seed_mask = F.expr(
        f"shiftleft(shiftrightunsigned(-1L, {REGION_SEEDS} - length), `offset`)"
    )
    totals = with_key_totals(
        stage_as_table(segments),
        REGION_KEY,
        earliest=F.min(number),
        last_uncut=F.max(F.when(is_uncut, number)),
        uncut_seeds=F.bit_or(F.when(is_uncut, seed_mask)),
        seekers=F.count_if(is_uncut),
        holders=F.count("*"),
        first_cut=F.min(F.when(~is_uncut, F.struct("number", "position"))),
    )
    in_range = (F.col("earliest") < F.col("last_uncut")) & (
        number <= F.col("last_uncut")
    )
    candidates = totals.filter(
        in_range & (seed_mask.bitwiseAND(F.col("uncut_seeds")) != 0)
    )
    assigned_df = (
        _assign_cells(candidates, rules)
        .select(*segments.columns, "cell", "role")
        .drop("uncut")
    )
    shuffled_words = F.col("length") + 2 * rules.margin
    return stage_as_table(assigned_df, words=F.zeroifnull(F.sum(shuffled_words)))


def _assign_cells(segments: DataFrame, rules: PassageRules) -> DataFrame:
    """Replicate each segment to every ``cell`` in which it has a ``role``.

    A segment is a candidate in all cells of its band. If uncut, it is also a query in all cells of
    its tile. With duplicated text every band would find the same matches, so the first cut segments
    are replicated to all bands (flagged ``GUEST``) as a baseline that later candidates must exceed.
    """
    is_uncut = F.col("uncut")
    tile = F.col("tile")
    band = F.col("band")
    band_size = CANDIDATES_PER_QUERY * F.least("seekers", F.lit(SEEKERS_PER_TASK))
    grid_shape = {
        "tiles": F.ceil(F.col("seekers") / SEEKERS_PER_TASK),
        "bands": F.ceil(
            F.col("holders") / F.greatest(band_size, F.lit(LEAST_HOLDERS_PER_TASK))
        ),
    }
    primary_tile = F.pmod(F.xxhash64("number", "position"), "tiles")
    primary_band = F.pmod(F.hash("number", "position"), "bands")
    is_baseline = ~is_uncut & (F.col("number") == F.col("first_cut.number"))
    is_baseline &= F.col("position") < F.col("first_cut.position") + 2 * rules.margin
    is_query = is_uncut & (tile == primary_tile)
    is_replica = band != primary_band
    role = F.when(is_query, SEEKS).otherwise(0) + F.when(is_replica, GUEST).otherwise(0)

    def fan_out(should_replicate: Column, count_column: str, primary: Column) -> Column:
        return F.explode(
            F.when(
                should_replicate, F.sequence(F.lit(0), F.col(count_column) - 1)
            ).otherwise(F.array(primary))
        )

    return (
        segments.withColumns(grid_shape)
        .withColumn("band", fan_out(is_uncut | is_baseline, "bands", primary_band))
        .withColumn("tile", fan_out(~is_replica | is_baseline, "tiles", primary_tile))
        .withColumns({"cell": tile * F.col("bands") + band, "role": role})
    )


def _select_alignment_words(words: DataFrame, chains: DataFrame) -> DataFrame:
    """Select word hashes and layouts for only the documents referenced by ``chains``.

    ``is_later`` and ``is_source`` flag a document's side of a chain, so that either side can be
    selected without another join.
    """
    true_lit, false_lit = F.lit(True), F.lit(False)
    side_flags = stage(
        chains.select(
            "number", true_lit.alias("is_later"), false_lit.alias("is_source")
        )
        .union(chains.select("source", false_lit, true_lit))
        .groupBy("number")
        .agg(
            F.bool_or("is_later").alias("is_later"),
            F.bool_or("is_source").alias("is_source"),
        )
    )
    return join_to_texts(words, side_flags, ["number"], "inner")


def _aligned(
    chains: StagedTable, words: StagedTable, rules: PassageRules, skip_covered: bool
) -> DataFrame:
    """Join each chain to its source span, co-partition it with its target document and align it.

    ``skip_covered`` skips chains contained in a passage from the same source.
    """
    align_fn = partial(_align_documents, rules=rules, skip_covered=skip_covered)
    start, end = (F.col(name) * WORD_BYTES for name in ("source_start", "source_end"))
    source_span = F.col("words").substr(start + 1, end - start).alias("words")
    is_hot = detect_staged_hot_keys(chains, ["source"])
    is_hot = F.lit(False) if is_hot is None else is_hot
    num_partitions = words.rows.rdd.getNumPartitions()

    def align(subset: StagedTable) -> DataFrame:
        doc_words = _select_alignment_words(words.rows, subset.rows)
        sources = doc_words.filter("is_source").selectExpr(
            "number AS source", "rank", "words"
        )
        unsalted_df = sources.join(subset.rows.filter(~is_hot).hint("merge"), "source")
        salted_df = salted_join(
            subset.rows.filter(is_hot),
            sources.filter(is_hot),
            ["source"],
            ["number"],
            is_hot,
        )
        source_spans = unsalted_df.unionByName(salted_df).select(
            "number",
            F.col("rank").alias("source_rank"),
            source_span,
            "sizes",
            "anchors",
        )
        targets = doc_words.filter("is_later").select(
            "number", "words", *DOCUMENT_KEY, "layout"
        )
        # Spark skips the second shuffle when both sides of the union are co-partitioned.
        combined_df = (
            source_spans.repartition(num_partitions, "number")
            .unionByName(targets, allowMissingColumns=True)
            .repartition(num_partitions, "number")
        )
        # A target document's row has a null source_rank, so it sorts before its chains.
        sorted_df = combined_df.sortWithinPartitions("number", "source_rank")
        return map_rows(sorted_df, align_fn, PASSAGES_SCHEMA)

    # Double the source word count to account for the target documents.
    return _apply_in_rounds(
        chains, F.xxhash64("number"), 2 * chains.measures["words"], words, align
    )


def _merge_passages(passages: DataFrame) -> StagedTable:
    """Merge overlapping or adjacent passages into spans, returning one row per document."""
    window = Window.partitionBy(*DOCUMENT_KEY).orderBy("first_word")
    max_prev_end = F.max("end_word").over(
        window.rangeBetween(Window.unboundedPreceding, -1)
    )
    span_start = F.when(
        F.coalesce(max_prev_end < F.col("first_word"), F.lit(True)), F.col("first_word")
    )
    sources = F.array_distinct(F.flatten(F.collect_list("sources")))
    return stage(
        passages.withColumn("opening", span_start)
        .withColumn("opening", F.max("opening").over(window))
        .groupBy(*DOCUMENT_KEY, "opening")
        .agg(
            (F.max("end_word") - F.min("first_word")).alias("words"),
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            ),
            F.collect_set("source_rank").alias("sources"),
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sum("words").alias("removed_words"),
            F.sort_array(F.collect_list("span")).alias("spans"),
            F.sort_array(sources).alias("source_ranks"),
        )
    )


def _hash_words(text: bytes) -> np.ndarray:
    return np.fromiter(map(crc32, text.split()), "<u4")


def _hash_words_with_layout(text: bytes) -> tuple[bytes, bytes]:
    codes = np.frombuffer(text, np.uint8)
    in_word = (codes != ord(" ")) & ((codes < ord("\t")) | (codes > ord("\r")))
    return _hash_words(text).tobytes(), np.packbits(in_word).tobytes()


def _split_runs(
    key: tuple, rows: Iterator[tuple], rules: PassageRules
) -> Iterator[tuple]:
    """Split a document's runs at region and passage boundaries. Passage rows have a null source."""
    (number,), rows, margin = key, list(rows), rules.margin
    cut_mask = bytearray(
        max(start + length * repeats for start, _, _, length, repeats in rows)
    )
    for start, source, _, length, _ in rows:
        if source is None:
            cut_mask[start : start + length] = b"\1" * length
    searched_start = searched_end = -1
    for start, source, source_pos, length, repeats in rows:
        end = start + length * repeats
        while source is not None and start < end:
            region, offset = divmod(source_pos, REGION_SEEDS)
            stop = end if repeats > 1 else min(end, start + REGION_SEEDS - offset)
            if (boundary := cut_mask.find(1 - cut_mask[start], start, stop)) >= 0:
                stop = boundary
            is_uncut = source != number and not cut_mask[start]
            if repeats > 1:
                # Two runs of a repeated word align best at an end; inner seeds' passages cover the rest.
                last_passage_start = stop - 1 + rules.seed_words - rules.min_words
                inner_positions = (
                    range(start, last_passage_start, rules.min_words)
                    if is_uncut
                    else ()
                )
                for position in {start, *inner_positions, stop - 1}:
                    yield number, position, source, region, offset, 1, is_uncut, is_uncut
            else:
                # A match can extend past its context window, so recheck all candidates once per margin.
                restart_search = is_uncut and (
                    start > searched_end or stop - searched_start > margin
                )
                if is_uncut:
                    searched_start = start if restart_search else searched_start
                    searched_end = stop
                yield number, start, source, region, offset, stop - start, is_uncut, restart_search
                source_pos += stop - start
            start = stop


def _chain_pair(
    pair: tuple, runs: Iterator[tuple], rules: PassageRules
) -> Iterator[tuple]:
    """Chain the matches between two documents, yielding one row per required source span.

    ``sizes`` holds the number of ``anchors`` in each chain. The anchors' source positions are
    relative to ``source_start``.
    """
    step = rules.seed_words
    margin = rules.margin
    all_anchors = []
    for target_pos, source_pos, length, repeats in runs:
        all_anchors += [(target_pos + i, source_pos) for i in range(repeats)]
        if length > 1:
            # A contiguous run is fully covered by its end anchors plus one anchor per seed length.
            inner_offsets = range(step - target_pos % step, length - 1, step)
            all_anchors += [
                (target_pos + offset, source_pos + offset)
                for offset in (*inner_offsets, length - 1)
            ]
    chains_by_span = defaultdict(lambda: (array("i"), array("i")))
    for chain in find_collinear_chains(all_anchors, reward=2 * rules.min_words):
        start = max(0, chain[0][1] - margin)
        sizes, anchors = chains_by_span[start, chain[-1][1] + step + margin]
        sizes.append(len(chain))
        for target_pos, source_pos in chain:
            anchors.extend((target_pos, source_pos - start))
    for source_span, (sizes, anchors) in chains_by_span.items():
        yield *pair, *source_span, sizes.tobytes(), anchors.tobytes()


def _align_documents(
    rows: Iterator[tuple], rules: PassageRules, skip_covered: bool
) -> Iterator[tuple]:
    candidates = (
        chain
        for batch in _batch_rows(rows)
        for chain in _prefilter_chains(batch, rules)
    )
    for (number, _, packed_words, _, _, *key, layout), group in groupby(
        candidates, itemgetter(0)
    ):
        chains = (chain[1:] for chain in group)
        for passage in _align_document(
            packed_words, layout, chains, rules, skip_covered
        ):
            yield number, *key, *passage


def _batch_rows(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Yield size-bounded batches in which every chain still follows its target document's row."""
    batch, batch_bytes = [], 0
    for row in rows:
        if row[1] is None:
            target_row = row
        batch.append(row)
        batch_bytes += len(row[2])
        if batch_bytes >= PREFILTER_BATCH_BYTES:
            yield batch
            batch, batch_bytes = [target_row], 0
    if batch:
        yield batch


def _prefilter_chains(rows: list[tuple], rules: PassageRules) -> Iterator[tuple]:
    """Extend the anchors of all short chains in bulk and keep chains that reach the minimum length."""
    _, ranks, texts, sizes, anchors, *_ = zip(*rows)
    words = np.frombuffer(b"".join(texts), "<u4")
    offsets = np.cumsum([0, *map(len, texts)]) // WORD_BYTES
    target_rows = np.maximum.accumulate(
        [row_idx if rank is None else 0 for row_idx, rank in enumerate(ranks)]
    )
    chain_rows = np.repeat(
        np.arange(len(rows)), [len(packed or b"") // WORD_BYTES for packed in sizes]
    )
    sizes = np.frombuffer(b"".join(filter(None, sizes)), np.int32)
    anchors = np.frombuffer(b"".join(filter(None, anchors)), np.int32).reshape(-1, 2)
    chain_offsets = np.cumsum(sizes) - sizes
    starts = anchors[:, 0].copy()
    ends = anchors[:, 0] + rules.seed_words

    def get_lengths() -> np.ndarray:
        return np.maximum.reduceat(ends, chain_offsets) - np.minimum.reduceat(
            starts, chain_offsets
        )

    def get_bounds(row_indices: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return np.array(
            [
                offsets[row_indices],
                offsets[row_indices] + positions,
                offsets[row_indices + 1],
            ]
        )

    is_short = np.repeat(get_lengths() < rules.min_words, sizes)
    source_rows, (target_pos, source_pos) = (
        np.repeat(chain_rows, sizes)[is_short],
        anchors[is_short].T,
    )
    target_bounds = get_bounds(target_rows[source_rows], target_pos)
    source_bounds = get_bounds(source_rows, source_pos)
    max_extension, single_anchor_extension = extend_anchors(
        words, target_bounds, words, source_bounds, rules.min_words
    )
    backward, forward = np.where(
        np.repeat(sizes == 1, sizes)[is_short], single_anchor_extension, max_extension
    )
    starts[is_short], ends[is_short] = target_pos - backward, target_pos + forward
    for row_idx, offset, size in np.array([chain_rows, chain_offsets, sizes]).T[
        get_lengths() >= rules.min_words
    ]:
        yield rows[target_rows[row_idx]], texts[row_idx], anchors[
            offset : offset + size
        ].tobytes(), ranks[row_idx]


def _align_document(
    packed_words: bytes,
    layout: bytes,
    rows: Iterator[tuple],
    rules: PassageRules,
    skip_covered: bool,
) -> Iterator[tuple]:
    words = np.frombuffer(packed_words, "<u4").tolist()
    in_word = np.unpackbits(np.frombuffer(b"\0" + layout + b"\0", np.uint8))[7:]
    word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    for source_rank, chains in groupby(rows, itemgetter(2)):
        covered = set()
        for source_span, anchors, _ in sorted(
            chains, key=lambda row: (-len(row[1]), row)
        ):
            chain = np.frombuffer(anchors, np.int32).reshape(-1, 2).tolist()
            chain_positions = range(chain[0][0], chain[-1][0] + rules.seed_words)
            if skip_covered and covered.issuperset(chain_positions):
                continue
            source_words = np.frombuffer(source_span, "<u4").tolist()
            for alignment in align_chain(
                words, source_words, chain, rules.seed_words, rules.min_words
            ):
                positions = range(alignment.start, alignment.end)
                if len(positions) >= rules.min_words and not covered.issuperset(
                    positions
                ):
                    covered.update(positions)
                    byte_range = word_boundaries[
                        [2 * alignment.start, 2 * alignment.end - 1]
                    ].tolist()
                    yield source_rank, alignment.start, alignment.end, alignment.edits, *byte_range
