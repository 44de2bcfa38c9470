"""A Bloom filter stored as a small table, used to pre-filter a large table before a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglantern.plans.staging import StagedTable, stage

# The filter is broadcast, so its size in 64-bit words is capped at the cost of selectivity.
MAX_WORDS = 1 << 22
KEYS_PER_WORD = 4
BITS_PER_KEY = 3

# At this many keys per word, the false positive rate is about 50%.
SATURATED_KEYS_PER_WORD = 32


def is_selective(table: StagedTable) -> bool:
    """Return whether a Bloom filter on the table's keys would reject most non-matching keys."""
    return table.count <= SATURATED_KEYS_PER_WORD * MAX_WORDS


def with_possible_match(
    rows: DataFrame, table: StagedTable, key: str, name: str
) -> DataFrame:
    """Add a boolean column ``name`` indicating whether the row's ``key`` might be in ``table``.

    False positives are possible, but false negatives are not. The key is hashed, so it must have
    the same type on both sides.
    """
    num_words = min(table.count // KEYS_PER_WORD + 1, MAX_WORDS)
    word_index = F.pmod(F.xxhash64(key), F.lit(num_words)).alias("_word")
    mask = _key_bitmask(key)
    bloom_filter = stage(
        table.rows.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
    ).rows
    return (
        rows.select("*", word_index)
        .join(F.broadcast(bloom_filter), "_word", "left")
        .select(
            *rows.columns, F.col("_bits").bitwiseAND(mask).eqNullSafe(mask).alias(name)
        )
    )


def _key_bitmask(key: str) -> Column:
    one, mask = F.lit(1).cast("bigint"), F.lit(0)
    for i in range(BITS_PER_KEY):
        bit_index = F.shiftright(F.hash(key), 6 * i).bitwiseAND(63)
        mask = mask.bitwiseOR(F.call_function("shiftleft", one, bit_index))
    return mask
