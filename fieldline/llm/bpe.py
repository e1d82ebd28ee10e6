"""Exact BPE encoding that works out shared passages once.

Texts are cut into chunks where a rolling hash of the last 32 bytes says so,
so a passage is cut alike wherever it stands. A task encodes a chunk once and
reuses its tokens in every document that has it. Chunks are not exchanged
between tasks: that would move every text over the network, which costs more
than encoding it again.

A cut inside a word would change tokens. Between a character that is not white
space and a following white space every encoding agrees, because no token of a
byte-level split pattern reaches across. So each cut moves on to the next such
place, and the tokens of a text are those of its chunks in a row. The same
places part a new chunk into units, mostly words, and only units that the task
has not met go to the tokenizer.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StructType

from fieldline.llm import arrays

#: White space of more than one byte in UTF-8, as the tokenizers' split patterns understand it.
_WIDE_SPACE = [int.from_bytes(chr(c).encode()) for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
#: A word ends for sure where a letter of ASCII meets a full stop or comma, too.
_LETTER, _STOP = (np.isin(np.arange(256), list(x)) for x in (b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", b".,"))
#: Most units and chunks that a task remembers; beyond that it keeps only the units in use.
_UNITS, _CHUNKS = 1 << 18, 1 << 14


def agreements(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Places where a token ends in every encoding, in order; bounds of texts are such."""
    before, after = data[:-1], data[1:]
    agree = np.zeros(len(data) + 1, bool)
    agree[1:-1] = ~arrays.SPACE[before] & arrays.SPACE[after] | _LETTER[before] & _STOP[after]
    wide = np.flatnonzero(agree[1:-1] & (before >= 0x80)) + 1
    last = sum(data[wide - k].astype(np.int64) << 8 * (k - 1) for k in (1, 2, 3))
    agree[wide[np.isin(last, _WIDE_SPACE) | np.isin(last & 0xFFFF, _WIDE_SPACE)]] = False
    agree[bounds] = True
    return np.flatnonzero(agree)


def _joined(firsts: pa.Array, strings: pa.Array, between: str) -> np.ndarray:
    """The strings of each list as one, from where the lists begin (and the last ends)."""
    strings = strings.cast(pa.large_string())
    lists = pa.LargeListArray.from_arrays(firsts, strings)
    return pc.binary_join(lists, pa.scalar(between, strings.type)).to_numpy(zero_copy_only=False)


class Encoder:
    """Token ids, as digits and commas, and decoded text of whole texts."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.units: dict[str, tuple[str, str]] = {}
        self.chunks: dict[bytes, tuple[str, str]] = {}

    def _learn(self, units: np.ndarray) -> None:
        new = [u for u in units if u not in self.units]
        if len(self.units) + len(new) > _UNITS:
            self.units = {u: self.units[u] for u in units if u in self.units}
        ids = [x.ids for x in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        decoded = self.tokenizer.decode_batch(ids, skip_special_tokens=False)
        lists = pa.array(ids, pa.large_list(pa.int32()))
        self.units.update(zip(new, zip(_joined(lists.offsets, lists.values, ","), decoded)))

    def _encode_chunks(self, chunks: list[bytes]) -> Iterator[np.ndarray]:
        data, bounds = arrays.flat(pa.array(chunks, pa.large_binary()))
        cuts = agreements(data, bounds)
        units = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)).dictionary_encode()
        different = units.dictionary.to_numpy(zero_copy_only=False)
        self._learn(different)
        firsts = pa.array(np.searchsorted(cuts, bounds))
        for strings, between in zip(zip(*map(self.units.__getitem__, different)), (",", "")):
            yield _joined(firsts, pa.array(strings, pa.large_string()).take(units.indices), between)

    def encode(self, texts: list[list[bytes]]) -> list[tuple[str, str]]:
        """Encode texts given as their chunks."""
        if len(self.chunks) > _CHUNKS:
            self.chunks = {}
        if new := list({c for text in texts for c in text} - self.chunks.keys()):
            self.chunks.update(zip(new, zip(*self._encode_chunks(new))))
        found = ([self.chunks[c] for c in text] for text in texts)
        return [(",".join(x[0] for x in text), "".join(x[1] for x in text)) for text in found]


@lru_cache(1)
def _encoder(path: str) -> Encoder:
    return Encoder(path)


def chunks(texts: pa.Array) -> list[list[bytes]]:
    """Each text as its chunks, cut by content and only where every encoding agrees."""
    data, bounds = arrays.flat(texts)
    cut = np.zeros(len(data) + 1, bool)
    if len(data) >= 32:
        cut[32:] = arrays.gram_hash(arrays.byte_symbols(data), 32) & np.uint64(511) == 0
    # The hash at a text's first bytes would reach into the text before it.
    near = (bounds[:-1, None] + np.arange(32)).ravel()
    cut[near[near < len(cut)]] = False
    places = agreements(data, bounds)
    moved = places[np.searchsorted(places, np.flatnonzero(cut))]
    cut[:] = False
    cut[moved] = cut[bounds] = True
    ends, raw = np.flatnonzero(cut), data.tobytes()
    firsts, ends = np.searchsorted(ends, bounds).tolist(), ends.tolist()
    return [[raw[x:y] for x, y in zip(ends[a:b], ends[a + 1 : b + 1])] for a, b in zip(firsts, firsts[1:])]


def _encoded(documents: DataFrame, path: str, finish: Callable, added: StructType) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(path)
        for batch in batches:
            for piece in arrays.pieces(batch, "text"):
                rows = [finish(ids, decoded) for ids, decoded in encoder.encode(chunks(piece.column("text")))]
                yield pa.RecordBatch.from_arrays([*piece.columns, *(pa.array(c) for c in zip(*rows))], [*piece.schema.names, *added.names])

    documents = documents.drop(*added.names)
    return documents.mapInArrow(run, StructType(documents.schema.fields + added.fields))


def encode(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Documents with ``token_ids`` of their whole text.

    The ids are those that the tokenizers library gives for the file
    ``tokenizer`` without added special tokens, truncation or padding; the
    file needs a byte-level split pattern. A null or empty text has no tokens.
    """
    finish = lambda ids, decoded: (np.array(ids.split(",") if ids else [], np.int32),)
    return _encoded(documents, tokenizer, finish, StructType().add("token_ids", ArrayType(IntegerType())))


def round_trip(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Documents with digests of their tokens and of the text decoded from them.

    Adds n_tokens, ids_sha256 (of the decimal ids joined by commas) and
    decoded_sha256 (of the decoded text in UTF-8), in lower-case hex. Equal
    texts have equal rows; a null text counts as an empty one. Columns named
    like a result are replaced.
    """
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    finish = lambda ids, decoded: (ids.count(",") + 1 if ids else 0, digest(ids), digest(decoded))
    added = StructType().add("n_tokens", "long").add("ids_sha256", "string").add("decoded_sha256", "string")
    return _encoded(documents, tokenizer, finish, added)
