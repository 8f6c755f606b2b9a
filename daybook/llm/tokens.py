"""Tokenize documents and split the token ids into pieces that each fit in a training sequence."""

from __future__ import annotations

import codecs
import re
import string
import struct
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer, pre_tokenizers

from daybook.llm import arrays
from daybook.llm.columns import limit_arrow_batch_size, text_or_empty

ID_TYPE = np.dtype("<u4")
_CHUNK_CACHE_SIZE = 170_000
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_BEFORE, _BETWEEN = 1, 2
# Latin, Greek and Cyrillic letters, with an optional leading space.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΣ-ϵЀ-ҁ]+")
# A byte-level vocabulary maps printable bytes to themselves and the rest to code points starting at 256.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SYMBOLS = "".join(
    chr(256 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte)
    for byte in range(256)
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize documents into one row per piece: ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and ``ids``.

    Each text is encoded in full without adding special tokens, then ``eos_id`` is appended. Only documents
    longer than ``max_length`` are split; every piece is full except possibly the first. ``ids`` holds
    little-endian unsigned 32-bit integers. ``tokenizer_file`` is a ``tokenizers`` library file that is
    read on the driver and broadcast.

    Null or empty text encodes to just ``eos_id``. Duplicate rows and rows with a null id are processed like
    any other. Other columns are ignored, and empty input returns an empty result.
    """
    if max_length < 1:
        raise ValueError("A sequence holds at least one token")
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or ChunkEncoder(Tokenizer.from_str(tokenizer_json.value))
            offset = 0
            for texts in arrays.iter_text_slices(batch["text"], 4 * arrays.SLICE_BYTES):
                yield _split_into_pieces(
                    batch["doc_id"].slice(offset, len(texts)),
                    *encoder.encode(texts),
                    max_length,
                    eos_id,
                )
                offset += len(texts)

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    return limit_arrow_batch_size(texts).mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


class ChunkEncoder:
    """Tokenizer wrapper that produces identical ids but caches them for repeated words.

    A byte-level tokenizer never merges across the end of a word or across the whitespace before one,
    so texts are split there and each chunk's ids are cached. Other tokenizers receive whole texts.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Disable the library's word cache: it outlives its tokenizer and would leak worker memory on every task.
        if resize_cache := getattr(tokenizer.model, "_resize_cache", None):
            resize_cache(0)
        self._tokenizer = tokenizer
        self._known: dict[str, bytes] = {}
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._splits_at_words = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
            and all(re.fullmatch(r"[<\[]\S*", token.content) for token in added_tokens)
        )
        self._cuts_between = _build_boundary_table(
            [token.content.encode() for token in added_tokens]
        )

    def encode(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets that delimit each text."""
        data, text_offsets = arrays.to_bytes_and_offsets(texts)
        chunk_offsets = self._cuts(data, text_offsets)
        chunks = arrays.from_bytes_and_offsets(data, chunk_offsets).dictionary_encode()
        distinct = chunks.dictionary.to_numpy(zero_copy_only=False)
        encoded = pa.array(
            [self._known.get(chunk) or self._tokenize(chunk) for chunk in distinct],
            pa.large_binary(),
        )
        id_bytes, id_offsets = arrays.to_bytes_and_offsets(encoded.take(chunks.indices))
        return (
            id_bytes.view(ID_TYPE),
            id_offsets[np.searchsorted(chunk_offsets, text_offsets)]
            // ID_TYPE.itemsize,
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._splits_at_words:
            boundary_flags = self._cuts_between[
                data[:-1].astype(np.uint16) << 8 | data[1:]
            ]
            is_boundary[:-2] = boundary_flags & _BEFORE
            # A text's trailing space is not the start of the next text's first word.
            is_boundary[text_offsets - 1] = False
            is_boundary[1:-1] |= boundary_flags & _BETWEEN > 0
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _tokenize(self, chunk: str) -> bytes:
        if self._splits_at_words and _PLAIN_WORD_PATTERN.fullmatch(chunk):
            # A single pre-token needs only the BPE merges, which cost a third of the full pipeline.
            symbols, _ = codecs.charmap_decode(chunk.encode(), "strict", _BYTE_SYMBOLS)
            token_ids = [token.id for token in self._tokenizer.model.tokenize(symbols)]
        else:
            token_ids = self._tokenizer.encode(chunk, add_special_tokens=False).ids
        id_bytes = struct.pack(f"<{len(token_ids)}I", *token_ids)
        # Frequent words appear early, so the cache needs no eviction once it is full.
        if len(chunk) <= 32 and len(self._known) < _CHUNK_CACHE_SIZE:
            self._known[chunk] = id_bytes
        return id_bytes


def _build_boundary_table(special_tokens: Sequence[bytes]) -> np.ndarray:
    """Build a byte-pair lookup table of guaranteed pre-token starts: at the first byte, the second, or both."""
    printable = range(0x21, 0x7F)
    word_start_bytes = set(range(0x21, 0x100)) - {
        *_WHITESPACE_LEAD_BYTES,
        *(token[0] for token in special_tokens),
    }
    table = np.zeros((256, 256), np.uint8)
    table[ord(" "), list(word_start_bytes)] = _BEFORE
    table[ord("\n"), list(word_start_bytes)] = _BEFORE | _BETWEEN
    table[printable, ord("\n")] = _BETWEEN
    table[
        np.ix_(
            list((string.ascii_letters + string.digits).encode()),
            list(string.punctuation.encode()),
        )
    ] = _BETWEEN
    for token in special_tokens:
        table[list(token[:-1]), list(token[1:])] = 0
    return table.ravel()


def _split_into_pieces(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    offsets: np.ndarray,
    max_length: int,
    eos_id: int,
) -> pa.RecordBatch:
    doc_lengths = np.diff(offsets) + 1
    piece_offsets = arrays.sizes_to_offsets(-(-doc_lengths // max_length))
    doc_indices = arrays.offsets_to_parent_indices(piece_offsets)
    piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
    ends = ((doc_lengths - 1) % max_length + 1)[
        doc_indices
    ] + piece_indices * max_length
    lengths = np.minimum(ends, max_length)
    ids_with_eos = np.insert(token_ids, offsets[1:], eos_id).view(np.uint8)
    piece_ids = arrays.from_bytes_and_offsets(
        ids_with_eos,
        arrays.sizes_to_offsets(lengths * ID_TYPE.itemsize),
        pa.large_binary(),
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": piece_ids.cast(pa.binary()),
        }
    )
