"""Mine log templates from free-text messages.

Numbers and ids are masked by pattern. Variable words are detected from context: when many lines
differ in only one word, that word becomes a wildcard. Full messages are mined line by line, so
stack traces of any depth share a template.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglantern.functions.text import mask_ids
from loglantern.plans.skew import lookup_join
from loglantern.plans.staging import StagedTable, stage, stage_as_table

WILDCARD = "<*>"
WORD_PATTERN = r"<\*>|[\p{L}\p{M}\p{N}]+"

# Minimum number of distinct words at a position before it becomes a wildcard.
MIN_VARIANTS = 4


def assign_templates(logs: DataFrame, min_variants: int = MIN_VARIANTS) -> DataFrame:
    """Add each log's ``template`` and a ``template_id`` derived only from the template text.

    Templates drop blank lines, trim spaces around lines and collapse consecutive duplicate
    lines. A log without a message gets the empty template.
    """
    masked = _with_masked_message(logs)
    templates = _mine_templates(masked.select("shape_id", "shape"), min_variants)
    assigned = lookup_join(
        masked.drop("shape"), templates, ["shape_id"], spread_by=["id"]
    )
    return assigned.select(*logs.columns, "template_id", "template")


def template_catalog(logs: DataFrame, min_variants: int = MIN_VARIANTS) -> DataFrame:
    """Return one row per template with log and service counts, first/last seen and an example id.

    The logs are scanned once and pre-aggregated to one row per masked message and service.
    """
    message_stats = stage(
        _with_masked_message(logs)
        .groupBy("shape_id", "shape", "service")
        .agg(
            F.count("*").alias("logs"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            F.min("id").alias("example_id"),
        )
    )
    templates = _mine_templates(
        message_stats.rows.select("shape_id", "shape"), min_variants
    )
    assigned = lookup_join(
        message_stats.rows,
        templates,
        ["shape_id"],
        ["service"],
        at_most=message_stats.count,
    )
    return assigned.groupBy("template_id", "template").agg(
        F.sum("logs").alias("logs"),
        F.count_distinct("service").alias("services"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min("example_id").alias("example_id"),
    )


def _with_masked_message(logs: DataFrame) -> DataFrame:
    """Add ``shape``, the message with ids masked, and ``shape_id``, its SHA-256 join key."""
    masked = logs.withColumn("shape", mask_ids(F.coalesce("msg", F.lit("")), WILDCARD))
    return masked.withColumn("shape_id", F.unhex(F.sha2("shape", 256)))


def _mine_templates(masked_messages: DataFrame, min_variants: int) -> StagedTable:
    """Return the ``template`` and ``template_id`` for each ``shape_id``."""
    if min_variants < 2:
        raise ValueError("a slot needs at least two variants")
    distinct_messages = stage(masked_messages.distinct())
    lines = (
        distinct_messages.rows.select(
            "shape_id", F.posexplode(F.split("shape", r"[\r\n]+"))
        )
        .select("shape_id", F.col("pos").alias("place"), F.trim("col").alias("line"))
        .filter(F.col("line") != "")
    )

    line_templates = _mine_line_templates(lines, min_variants)
    ordered_parts = F.sort_array(F.collect_list(F.struct("place", "template")))[
        "template"
    ]
    parts = F.col("parts")
    deduped_parts = F.filter(
        parts, lambda part, pos: ~part.eqNullSafe(F.get(parts, pos - 1))
    )
    assembled = (
        lookup_join(lines, line_templates, ["line"], spread_by=["shape_id", "place"])
        .groupBy("shape_id")
        .agg(ordered_parts.alias("parts"))
    )
    templates = distinct_messages.rows.join(assembled, "shape_id", "left").select(
        "shape_id", F.concat_ws("\n", deduped_parts).alias("template")
    )
    return stage(templates.withColumn("template_id", F.xxhash64("template")))


def _mine_line_templates(lines: DataFrame, min_variants: int) -> StagedTable:
    """Return each distinct line with its ``template``.

    A new wildcard can make more lines match and expose further wildcards, so this iterates to a
    fixed point. It always terminates because wildcards are never removed.
    """
    distinct_lines = lines.select("line", F.col("line").alias("template")).distinct()
    templates = stage(
        distinct_lines.withColumn("line_id", F.monotonically_increasing_id())
    )
    while True:
        words = _explode_word_contexts(templates.rows)
        is_wildcard = F.col("word") == WILDCARD
        # If the context already has a wildcard, a single literal word is enough to merge into it.
        is_variable = F.count_distinct("word") >= F.when(
            F.bool_or(is_wildcard), 2
        ).otherwise(min_variants)
        contexts = stage(
            words.groupBy("context").agg(is_variable.alias("varies")).filter("varies")
        )
        if not contexts.count:
            return templates
        candidates = (
            lookup_join(words, contexts, ["context"], spread_by=["line_id"])
            .filter(~is_wildcard)
            .groupBy("line_id")
            .agg(
                F.collect_set("place").alias("slots"),
                F.max("fixed_words").alias("fixed_words"),
            )
        )
        # If every word varies, keep the first, since an all-wildcard template is uninformative.
        anchor_pos = F.when(
            F.size("slots") == F.col("fixed_words"), F.array_min("slots")
        )
        maskable = candidates.select(
            "line_id", F.array_except("slots", F.array(anchor_pos)).alias("slots")
        )
        new_wildcards = stage(maskable.filter(F.size("slots") > 0))
        if not new_wildcards.count:
            return templates
        tokens = F.transform(
            _tokenize("template"),
            lambda token, pos: F.when(
                F.array_contains("slots", pos), WILDCARD
            ).otherwise(token),
        )
        templates = stage_as_table(
            templates.rows.join(new_wildcards.for_join(), "line_id", "left").select(
                "line_id", "line", F.array_join(tokens, "").alias("template")
            )
        )


def _tokenize(text_col: str) -> Column:
    """Split text losslessly into words, wildcards and single non-word characters."""
    return F.regexp_extract_all(text_col, F.lit(f"(?s){WORD_PATTERN}|."), 0)


def _explode_word_contexts(lines: DataFrame) -> DataFrame:
    """Return one row per word with a hash of the line's other tokens, if they include a literal word.

    The line hash is the XOR of its token hashes, so excluding one token takes constant time.
    """

    def is_word(token: Column) -> Column:
        return token.rlike(rf"\A(?:{WORD_PATTERN})")

    token_hashes = F.transform("tokens", lambda token, pos: F.xxhash64(token, pos))
    line_hash = F.aggregate(
        token_hashes, F.lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )
    literal_words = F.filter(
        "tokens", lambda token: is_word(token) & (token != WILDCARD)
    )
    word = F.col("word")
    return (
        lines.withColumn("tokens", _tokenize("template"))
        .withColumns({"line_hash": line_hash, "fixed_words": F.size(literal_words)})
        .select("*", F.posexplode_outer("tokens").alias("place", "word"))
        .filter(is_word(word) & (F.col("fixed_words") > (word != WILDCARD).cast("int")))
        .withColumn(
            "context", F.col("line_hash").bitwiseXOR(F.xxhash64("word", "place"))
        )
    )
