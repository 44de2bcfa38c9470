"""Homomorphic document fingerprints, using only Spark's built-in functions.

Each paragraph (non-empty line) is hashed to a vector of 128 lanes, with one small odd integer per
hex digit of its SHA-512. A fingerprint is the sum of these vectors modulo 2^16, encoded as 512 hex
digits. It is therefore independent of paragraph order, and can be updated incrementally when
paragraphs are inserted or deleted, without reading the rest of the text.

The values are small and zero-centred, so sums rarely overflow, and the dot product of two
fingerprints estimates how many paragraphs their texts share. Fingerprints detect accidental
changes but are not cryptographically secure: 65,536 copies of one paragraph cancel out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglantern.llm.columns import let, split_lines, total

NUM_LANES = 128
LANE_DIGITS = 4
MODULUS = 16**LANE_DIGITS

# Number of hex digits of a paragraph hash to parse as one integer.
DIGITS_PER_WORD = 8


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of a text. Null or empty text gives all zeros."""
    paragraphs = F.array_remove(split_lines(text), "")
    hashes = F.transform(
        paragraphs, lambda paragraph: F.sha2(paragraph, 512).cast("binary")
    )
    return _encode_lanes(let(hashes, _sum_hash_vectors))


def add_paragraphs(base_fingerprint: Column, paragraphs: Column | str) -> Column:
    """Update a fingerprint for paragraphs inserted anywhere. A null fingerprint stays null."""
    return _encode_lanes(
        F.zip_with(
            _decode_lanes(base_fingerprint),
            _decode_lanes(fingerprint(paragraphs)),
            lambda a, b: a + b,
        )
    )


def delete(base_fingerprint: Column, paragraphs: Column | str) -> Column:
    """Update a fingerprint for deleted paragraphs. A null fingerprint stays null."""
    return _encode_lanes(
        F.zip_with(
            _decode_lanes(base_fingerprint),
            _decode_lanes(fingerprint(paragraphs)),
            lambda a, b: a - b,
        )
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate paragraph-level Dice similarity, from 0 to 1, with an error of about 0.09.

    The result is 1 if and only if the fingerprints are equal, and null if either is null.
    """

    def dice_coefficient(a: Column, b: Column) -> Column:
        dot_product = total(F.zip_with(a, b, lambda x, y: x * y))
        return F.try_divide(
            2 * dot_product, total(F.zip_with(a, b, lambda x, y: x * x + y * y))
        )

    estimate = let(
        _decode_lanes(left),
        lambda a: let(_decode_lanes(right), lambda b: dice_coefficient(a, b)),
    )
    return F.when(left == right, 1.0).when(
        left != right, F.greatest(estimate, F.lit(0.0))
    )


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Return ``(doc_id, fingerprint)`` for each row, without a shuffle."""
    return documents.select("doc_id", fingerprint("text").alias("fingerprint"))


def _sum_hash_vectors(hashes: Column) -> Column:
    """Sum the hashes lane by lane, mapping each hex digit d to 2d - 15."""

    def sum_word_lanes(words: Column) -> Column:
        def sum_lane(shift: int) -> Column:
            masked_sum = F.aggregate(
                words,
                F.lit(0).cast("bigint"),
                lambda acc, word: acc + word.bitwiseAND(15 << shift),
            )
            return 2 * F.shiftright(masked_sum, shift) - 15 * F.size(words).cast(
                "bigint"
            )

        return F.array(
            *(sum_lane(4 * digit) for digit in reversed(range(DIGITS_PER_WORD)))
        )

    def sum_lanes_at(start: Column) -> Column:
        return let(
            F.transform(hashes, lambda digest: _number(digest, start, DIGITS_PER_WORD)),
            sum_word_lanes,
        )

    return F.flatten(
        F.transform(_start_positions(NUM_LANES, DIGITS_PER_WORD), sum_lanes_at)
    )


def _decode_lanes(hex_fingerprint: Column) -> Column:
    """Decode a hex fingerprint into an array of signed lane values."""

    def parse_lane(digits: Column, start: Column) -> Column:
        return (
            _number(digits, start, LANE_DIGITS) + MODULUS // 2
        ) % MODULUS - MODULUS // 2

    def parse_lanes(digits: Column) -> Column:
        lanes = F.transform(
            _start_positions(NUM_LANES * LANE_DIGITS, LANE_DIGITS),
            lambda start: parse_lane(digits, start),
        )
        return F.when(digits.isNotNull(), lanes)

    return let(hex_fingerprint.cast("binary"), parse_lanes)


def _encode_lanes(lanes: Column) -> Column:
    def to_hex(lane: Column) -> Column:
        return F.lpad(F.hex(F.pmod(lane, F.lit(MODULUS))), LANE_DIGITS, "0")

    return F.lower(F.array_join(F.transform(lanes, to_hex), ""))


def _start_positions(num_digits: int, step: int) -> Column:
    return F.sequence(F.lit(1), F.lit(num_digits), F.lit(step))


def _number(digits: Column, start: Column, num_digits: int) -> Column:
    """Parse a hex substring as a bigint. ``digits`` is binary so that indexing needs no scan."""
    return F.conv(digits.substr(start, F.lit(num_digits)).cast("string"), 16, 10).cast(
        "bigint"
    )
