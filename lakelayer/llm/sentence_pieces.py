"""SentencePiece encoding and decoding of whole corpora.

A text's words, each led by the mark that stands for its space, are encoded
independently of each other. The distinct words of a batch that are still unknown
are sorted into a trie and walked depth first; each step extends the best encoding
of the prefix so far, so words that begin alike share that work.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from lakelayer.llm.corpus import documents
from lakelayer.llm.hashing import text_slices
from lakelayer.llm.prefix_bpe import PrefixBpe

MARK = "▁"
KNOWN_WORDS = 1 << 19


class PieceCodec:
    """Encodes and decodes as the BPE model of a SentencePiece file does, without begin or end pieces."""

    def __init__(self, model: bytes):
        self._library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        pieces = [library.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))]
        if any(MARK in pieces[i].lstrip(MARK) for i in plain):
            raise ValueError("pieces that run across words are not supported")
        self._ids = {pieces[i]: (i,) for i in plain}
        byte = {int(pieces[i][3:5], 16): i for i in range(size) if library.is_byte(i)}
        self._byte_ids, self._unknown = byte, library.unk_id()
        ordered = sorted((i for i in plain if len(pieces[i]) > 1), key=lambda i: -library.get_score(i))
        self._ranks = {pieces[i]: rank for rank, i in enumerate(ordered)}
        self._bpe = PrefixBpe(self._ranks, lru_cache(maxsize=None)(self._halves), strict=False)
        self._bytes = [b""] * size
        for i in plain:
            self._bytes[i] = pieces[i].encode()
        for value, i in byte.items():
            self._bytes[i] = bytes([value])
        # Ids of known words as bytes, which join fast, and the words that decoding alters.
        self._known: dict[str, bytes] = {}
        self._altered: set[str] = set()

    def _halves(self, token: str) -> tuple[str, str] | None:
        """The two parts that the last merge within ``token`` joins."""
        parts, pair = list(token), None
        while len(parts) > 1:
            rank, at = min((self._ranks.get(a + b, 1 << 30), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 30:
                return None
            pair = (parts[at], parts[at + 1])
            parts[at:at + 2] = ["".join(pair)]
        return pair

    def _piece_ids(self, token: str) -> tuple[int, ...]:
        """The id of a piece; a character without one is spelled in bytes."""
        if token not in self._ids:
            self._ids[token] = tuple(self._byte_ids[b] for b in token.encode()) if self._byte_ids else (self._unknown,)
        return self._ids[token]

    def _learn(self, keys: set[str]) -> None:
        """Encode the words behind new ``keys`` and decode them once.

        A key is a word without its mark; parts that start otherwise have a mark put first.
        """
        if len(self._known) > KNOWN_WORDS:
            self._known.clear()
            self._altered.clear()
        new = {k[1:] if k.startswith(MARK) else MARK + k: k for k in keys.difference(self._known)}
        # Runs of spaces have pieces of equal priority, whose order the library decides.
        spaced = [w for w in new if w.startswith(MARK * 2)]
        found = ((w, self._library.encode(w[1:].replace(MARK, " "))) for w in spaced)
        for word, ids in chain(found, self._walk(sorted(new.keys() - set(spaced)))):
            self._known[new[word]] = array("i", ids).tobytes()
            if b"".join(map(self._bytes.__getitem__, ids)) != word.encode():
                self._altered.add(new[word])

    def _walk(self, words: list[str]) -> Iterator[tuple[str, list[int]]]:
        for word, last, _ in self._bpe.walk(words):
            tokens, end = [], len(word)
            while end:
                tokens.append(last[end])
                end -= len(last[end])
            yield word, [i for t in reversed(tokens) for i in self._ids.get(t) or self._piece_ids(t)]

    def encode_batch(self, texts: list[str]) -> tuple[pa.ListArray, list[bool]]:
        """The ids of each text, and whether decoding them gives back the text."""
        marked = [self._library.normalize(t) if t else "" for t in texts]
        cut = [t[1:].split(MARK) if t.startswith(MARK) and MARK * 2 not in t and t != MARK
               else [w[1:] if w.startswith(MARK) and not w.startswith(MARK * 2) else MARK + w
                     for w in re.findall(f"{MARK}+[^{MARK}]*|[^{MARK}]+", t)] for t in marked]
        self._learn(set(chain.from_iterable(cut)))
        ids = [b"".join(map(self._known.__getitem__, t)) for t in cut]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        arrays = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
        # Where every word decodes to itself, the text does so up to what normalisation changed.
        same = [(self.decode(arrays[i].as_py()) if not self._altered.isdisjoint(words) else
                 form.replace(MARK, " ").removeprefix(" ")) == text
                for i, (text, form, words) in enumerate(zip(texts, marked, cut))]
        return arrays, same

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the space that encoding puts first."""
        text = b"".join(map(self._bytes.__getitem__, ids)).decode(errors="replace").replace(MARK, " ")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    """One codec per Python worker, so that tasks share the words it knows."""
    return PieceCodec(model)


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, token_ids, n_tokens, restored`` per row of ``docs (doc_id, text)``.

    ``model`` is the SentencePiece file's content. ``restored`` tells whether decoding
    the ids gives back the text. A null or empty text has no ids. Repeated rows give
    repeated rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for whole in batches:
            for batch in text_slices(whole):
                texts = [t or "" for t in batch.column("text").to_pylist()]
                ids, restored = codec.encode_batch(texts)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id"), ids, ids.value_lengths().cast(pa.int64()), pa.array(restored, pa.bool_()),
                ], names=["doc_id", "token_ids", "n_tokens", "restored"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, token_ids array<int>, n_tokens bigint, restored boolean")


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, text`` per row of ``encoded (doc_id, token_ids)``; null ids give null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            ids = batch.column("token_ids").to_pylist()
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([None if i is None else codec.decode(i) for i in ids], pa.string()),
            ], names=["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "token_ids").mapInArrow(run, f"doc_id {kind}, text string")


def read_model(path: str | None = None) -> bytes:
    """The model file at ``path``, by default ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as SentencePiece ids."""
    return encode_documents(documents(spark, root), read_model())
