"""Tokenize text with ``tokenizers`` and pack the token ids as little-endian uint32 values."""

import codecs
import json
import os
import re
import struct
from collections.abc import Callable, Sequence
from functools import lru_cache
from pathlib import Path

from pyspark.sql import Column
from tokenizers import Tokenizer

from loglantern.llm.tasks import WordCache, map_text_slices

ID_BYTES = 4

# Pipeline of a word-level BPE that lowercases, drops whitespace and splits off punctuation.
WORD_LEVEL_STEPS = {
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
    "pretokenizers": [
        {
            "type": "Split",
            "pattern": {
                "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
            },
            "behavior": "Removed",
            "invert": True,
        },
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": False,
        },
    ],
}

# Fast path: for Latin-1 letters plus an optional "." or ",", that pipeline only lowercases and splits.
PLAIN_WORD = re.compile(rb"((?:[A-Za-z]++|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])++)([.,]?)")

# A byte-level vocabulary maps non-printable Latin-1 bytes to code points starting at 256.
_INVISIBLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_TO_UNICODE = "".join(
    chr(256 + _INVISIBLE_BYTES.index(byte) if byte in _INVISIBLE_BYTES else byte)
    for byte in range(256)
)


def token_ids(
    text: Column | str, tokenizer_path: str | Path, end_id: int | None = None
) -> Column:
    """Encode the full text as packed token ids, adding no special tokens other than ``end_id``.

    Null is encoded as an empty string. The ids always match the tokenizer's own output. If its
    pipeline encodes words independently, recent words are served from a cache.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    suffix = b"" if end_id is None else _pack_ids([end_id])
    word_level = _is_word_level(json.loads(definition))

    def make_batch_encoder() -> Callable[[list[bytes]], list[bytes]]:
        encode = _get_cached_encoder(definition, word_level)
        return lambda texts: [encode(raw_text) + suffix for raw_text in texts]

    return map_text_slices(text, make_batch_encoder, "binary")


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str, word_level: bool) -> Callable[[bytes], bytes]:
    """Return an encoder that is reused across tasks, along with its word cache."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        _build_word_encoder(tokenizer) if word_level else _build_text_encoder(tokenizer)
    )


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _is_word_level(definition: dict) -> bool:
    steps = (definition["normalizer"] or {}) | (definition["pre_tokenizer"] or {})
    added_tokens = [token["content"] for token in definition["added_tokens"]]
    return all(
        steps.get(name) == expected for name, expected in WORD_LEVEL_STEPS.items()
    ) and all(token.endswith(">") and len(token.split()) == 1 for token in added_tokens)


def _build_text_encoder(tokenizer: Tokenizer) -> Callable[[bytes], bytes]:
    return lambda text: _pack_ids(
        tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids
    )


def _build_word_encoder(tokenizer: Tokenizer) -> Callable[[bytes], bytes]:
    bpe_tokenize = tokenizer.model.tokenize
    encode_text = _build_text_encoder(tokenizer)
    punctuation_ids = {mark: encode_text(mark) for mark in (b"", b".", b",")}

    def encode_word(word: bytes) -> bytes:
        match = PLAIN_WORD.fullmatch(word)
        if not match:
            return encode_text(word)
        lowercased = match[1].decode().lower().encode()
        if lowercased == word:
            byte_level_word, _ = codecs.charmap_decode(
                lowercased, "strict", BYTE_TO_UNICODE
            )
            return _pack_ids([token.id for token in bpe_tokenize(byte_level_word)])
        return word_cache[lowercased] + punctuation_ids[match[2]]

    word_cache = WordCache(encode_word)
    return lambda text: b"".join(map(word_cache.__getitem__, text.split()))
