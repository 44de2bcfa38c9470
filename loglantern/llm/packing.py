"""Packing by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

A document is split by the binary digits of its length: 5,000 tokens become chunks of 4,096, 512,
256, 128 and 8. Each chunk is a separate training sequence, so none needs padding or crosses a
document boundary. Chunks of equal length form a bucket, from which full batches are drawn.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglantern.llm.tokenizing import ID_BYTES
from loglantern.plans.skew import get_shuffle_partitions

MAX_LENGTH = 4096

# Exceeds the bit length of any chunk length.
BUCKETS = 32

# Shards are hash-partitioned across tasks, so several per task are needed to balance the load.
SHARDS_PER_TASK = 4


def split_into_chunks(tokenized: DataFrame, max_length: int = MAX_LENGTH) -> DataFrame:
    """Split ``(doc_id, ids)`` into ``(doc_id, start, length, ids_crc32, doc_tokens, ids)``.

    ``ids`` use the packed format of ``token_ids``. Each id belongs to exactly one chunk, and longer
    chunks come first. Null or empty ids yield no chunks, and duplicate rows yield duplicate chunks.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    doc_tokens = (F.length("ids") / ID_BYTES).cast("bigint")
    first_byte = F.col("start") * ID_BYTES + 1
    num_bytes = F.col("length") * ID_BYTES
    ids = F.col("ids").substr(first_byte.cast("int"), num_bytes.cast("int"))
    return (
        tokenized.select("doc_id", "ids", doc_tokens.alias("doc_tokens"))
        # Exploding a precomputed column stays in codegen, which avoids copying the ids per chunk.
        .withColumn("pieces", _chunk_ranges(F.col("doc_tokens"), max_length))
        .select("*", F.inline_outer("pieces"))
        .filter(F.col("start").isNotNull())
        .withColumn("ids", ids)
        .select(
            "doc_id",
            "start",
            "length",
            F.crc32("ids").alias("ids_crc32"),
            "doc_tokens",
            "ids",
        )
    )


def _chunk_ranges(num_tokens: Column, max_length: int) -> Column:
    def make_range(start: Column, length: Column) -> Column:
        return F.struct(start.alias("start"), length.cast("bigint").alias("length"))

    # The chunk for each set bit starts where the chunks for the higher bits end.
    bit_values = F.lit(
        [max_length >> shift for shift in range(1, max_length.bit_length())] + [0]
    )
    remainder_chunks = F.transform(
        F.filter(bit_values, lambda bit_value: num_tokens.bitwiseAND(bit_value) != 0),
        lambda bit_value: make_range(
            num_tokens - num_tokens % (2 * bit_value), bit_value
        ),
    )
    starts = F.sequence(F.lit(0), num_tokens, F.lit(max_length))
    full_chunks = F.transform(
        F.filter(starts, lambda start: start + max_length <= num_tokens),
        lambda start: make_range(start, F.lit(max_length)),
    )
    return F.concat(full_chunks, remainder_chunks)


def assign_buckets(
    chunks: DataFrame, batch_tokens: int = MAX_LENGTH, shards: int | None = None
) -> DataFrame:
    """Add ``sequence_id``, ``offset`` (always 0), ``bucket`` (log2 of the length) and ``batch_id``.

    A batch holds equal-length sequences totalling ``batch_tokens`` tokens, in a deterministic
    pseudo-random order. Each bucket is split into ``shards``, by default a few per shuffle
    partition; only a shard's last batch can be incomplete. Other columns are preserved.
    """
    shards = shards or SHARDS_PER_TASK * get_shuffle_partitions(chunks.sparkSession)
    shuffle_key = F.xxhash64("doc_id", "doc_tokens", "start", "ids_crc32")
    bucket = F.bit_count(F.col("length") - 1)
    partition_key = F.pmod(shuffle_key, F.lit(shards)) * BUCKETS + bucket
    ranked = chunks.select(
        F.struct("*").alias("row"),
        partition_key.alias("lane"),
        shuffle_key.alias("draw"),
    ).withColumn(
        "place", F.row_number().over(Window.partitionBy("lane").orderBy("draw")) - 1
    )

    def to_global_id(local_index: Column) -> Column:
        return local_index.cast("bigint") * (shards * BUCKETS) + F.col("lane")

    batch_size = F.greatest(F.lit(1), F.floor(batch_tokens / F.col("row.length")))
    row_with_ids = (
        F.col("row")
        .withField("sequence_id", to_global_id(F.col("place")))
        .withField("offset", F.lit(0).cast("bigint"))
        .withField("bucket", (F.col("lane") % BUCKETS).cast("int"))
        .withField("batch_id", to_global_id(F.floor(F.col("place") / batch_size)))
    )
    return ranked.select(row_with_ids.alias("row")).select("row.*")


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write Parquet partitioned by length, keeping each batch contiguous for the data loader."""
    sorted_sequences = sequences.sortWithinPartitions(
        "length", "batch_id", "sequence_id"
    )
    sorted_sequences.write.partitionBy("length").parquet(path)
