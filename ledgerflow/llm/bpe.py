"""Byte-pair encoding with a trained vocabulary, and decoding.

The encoder works on all new words of a slice at once. An index holds the rank of
the pair of symbols at every position; pairs are merged in ascending order of rank,
and each merge updates the entries of the pairs it touches. Words
already met by the same Python worker come from a bounded memo, so the cost
follows the number of different words more than the length of the texts.

Vocabularies are ``tokenizers`` JSON files of byte-level BPE models that end words
with a suffix and drop white space.
"""

from __future__ import annotations

import gc
import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm.storage import bound_batches
from ledgerflow.llm.words import MEMOS, slices

VOCABULARY = "word_bpe_49k.json"
# The same for many ASCII words at once, one a line.
_SHOWN_LINES = re.compile(r"[!-~\n]*+")
_PLAIN_LINES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|\n|[^a-z0-9\n]+")
# Stands for a pair of symbols that never merges.
NEVER = np.iinfo(np.int64).max
# Each of the two memos is emptied when it holds this many entries (about 170 bytes each).
MEMO_WORDS = 600_000

# Words of printable ASCII and the letters U+00C0 to U+00FF, which need no general normaliser.
_PLAIN = re.compile(rb"(?:[!-~]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")
_PLAIN_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z\u00df-\u00ff]+|[0-9]|[^a-z0-9\u00df-\u00ff]+")


def vocabulary_path(folder: str | None = None) -> str:
    """The default vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _folded(text: bytes) -> bytes:
    """``text`` with A to Z in lower case, so that more words are alike, unless that could change its ids.

    It could where a special token's name is spelled in capitals, or where an
    accent (U+0300 to U+036F) follows a letter and composes with one case only.
    """
    return text if b"<|" in text or b"\xcc" in text or b"\xcd" in text else text.lower()


class WordEncoder:
    """Encodes and decodes with one vocabulary file."""

    _loaded: dict[str, WordEncoder] = {}

    @classmethod
    def load(cls, path: str) -> WordEncoder:
        """The encoder of ``path``, read once per Python process."""
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.suffix = model.get("end_of_word_suffix")
        if model["type"] != "BPE" or not self.suffix or spec["decoder"] is not None:
            raise ValueError(f"{path}: not a word-end BPE vocabulary without a decoder")
        rules = Tokenizer.from_file(path)
        self.normalize, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        # Byte-level models show a byte as a printable character: these are the ones shown as another.
        self.shown = {b: self.split(chr(b + 0x40))[0][0][-1] for b in range(0x80, 0xC0)}
        self.vocab: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_at = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.names = [""] * (1 + max([*self.vocab.values(), *self.special.values()]))
        for name, i in [*self.vocab.items(), *self.special.items()]:
            self.names[i] = name
        self.width = len(self.names)
        merges = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        keys = np.array([self.vocab[a] * self.width + self.vocab[b] for a, b in merges])
        self.pair_rank = np.argsort(keys, kind="stable")
        self.pairs = keys[self.pair_rank]
        self.joined = np.array([self.vocab[a + b] for a, b in merges])
        # Symbols of single characters, inside a word and at its end.
        single = [c for c in self.vocab if len(c) == 1]
        self.inner, self.final = np.zeros((2, 1 + max(map(ord, single))), dtype=np.int64)
        for c in single:
            self.inner[ord(c)], self.final[ord(c)] = self.vocab[c], self.vocab[c + self.suffix]
        self.memo: dict[bytes, bytes] = {}
        self.piece_memo: dict[str | int, bytes] = {}

    def _pieces(self, word: bytes) -> list[str | int]:
        """The units BPE works on, or ids of special tokens, of one run without blanks."""
        if _PLAIN.fullmatch(word) and b"<|" not in word:
            pieces = _PLAIN_PIECES.findall(word.decode().lower())
            return pieces if word.isascii() else [p.encode().decode("latin-1").translate(self.shown) for p in pieces]
        out: list[str | int] = []
        for part in self.special_at.split(word.decode("utf-8", "replace")) if self.special else [word.decode()]:
            if part in self.special:
                out.append(self.special[part])
            elif part:
                out += [p for p, _ in self.split(self.normalize(part))]
        return out

    def _split(self, words: Iterable[bytes]) -> list[tuple[bytes, list[str | int]]]:
        """Every word with its pieces; plain ASCII words are taken apart in one scan."""
        plain, out = [], []
        for word in words:
            if word.isascii() and b"<|" not in word:
                plain.append(word)
            else:
                out.append((word, self._pieces(word)))
        text = b"\n".join(plain).decode("ascii").lower()
        if not _SHOWN_LINES.fullmatch(text):
            return out + [(word, self._pieces(word)) for word in plain]
        own: list[str | int] = []
        every = iter(plain)
        for piece in _PLAIN_LINES.findall(text):
            if piece == "\n":
                out.append((next(every), own))
                own = []
            else:
                own.append(piece)
        return out + [(word, own) for word in every]

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols, ``NEVER`` for pairs that don't merge."""
        key = left * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.pair_rank[at], NEVER)

    def merge(self, pieces: list[str]) -> list[bytes]:
        """Ids of every piece, as native 32-bit integers, by merging all of them through one pair index.

        ``rank`` is the index: for every position, the rank of the pair that starts
        there. Each pass applies the lowest rank that is active in each piece, at its
        first place, and updates the entries of the pairs that this touches. Pieces
        without an active pair leave the index.
        """
        size = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        code = np.frombuffer("".join(pieces).encode("utf-32-le"), dtype=np.uint32)
        symbol = self.inner[code]
        last = np.cumsum(size) - 1
        symbol[last] = self.final[code[last]]
        piece, alive = np.arange(len(pieces)), size
        rank = np.full(len(symbol), NEVER)
        rank[:-1] = self.pair_ranks(symbol[:-1], symbol[1:])
        rank[last] = NEVER
        out: list[bytes] = [b""] * len(pieces)
        while len(piece):
            first = np.cumsum(alive) - alive
            lowest = np.minimum.reduceat(rank, first)
            done = lowest == NEVER
            if done.any():
                gone = np.repeat(done, alive)
                ready, ends = symbol[gone].astype(np.uint32).tobytes(), np.cumsum(alive[done] * 4).tolist()
                for i, a, b in zip(piece[done].tolist(), [0, *ends], ends, strict=False):
                    out[i] = ready[a:b]
                piece, alive, lowest = piece[~done], alive[~done], lowest[~done]
                symbol, rank = symbol[~gone], rank[~gone]
                if not len(piece):
                    break
                first = np.cumsum(alive) - alive
            places = np.flatnonzero(rank == np.repeat(lowest, alive))
            at = places[np.searchsorted(places, first)]
            symbol[at] = self.joined[lowest]
            stays = np.ones(len(symbol), dtype=bool)
            stays[at + 1] = False
            symbol, rank = symbol[stays], rank[stays]
            alive = alive - 1
            at -= np.arange(len(at))
            end = np.cumsum(alive) - 1
            first = end - alive + 1
            after = np.minimum(at + 1, len(symbol) - 1)
            rank[at] = np.where(at < end, self.pair_ranks(symbol[at], symbol[after]), NEVER)
            inner = at > first
            before = at[inner] - 1
            rank[before] = self.pair_ranks(symbol[before], symbol[before + 1])
        return out

    def learn(self, words: Iterable[bytes]) -> None:
        """Add words to the memo."""
        split = self._split(words)
        if len(self.piece_memo) > MEMO_WORDS:
            self.piece_memo.clear()
        known = self.piece_memo
        pieces = list({p for _, ps in split for p in ps if p not in known})
        known.update((p, array("I", (p,)).tobytes()) for p in pieces if isinstance(p, int))
        pieces = [p for p in pieces if isinstance(p, str)]
        known.update(zip(pieces, self.merge(pieces), strict=True))
        for w, ps in split:
            self.memo[w] = known[ps[0]] if len(ps) == 1 else b"".join([known[p] for p in ps])

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """Ids of each UTF-8 text as native 32-bit integers; null counts as empty."""
        split = [_folded(t).split() if t else [] for t in texts]
        if len(self.memo) > MEMO_WORDS:
            self.memo.clear()
        found = [list(map(self.memo.get, words)) for words in split]
        partly = [i for i, ids in enumerate(found) if None in ids]
        if partly:
            gc.disable()  # nothing here is cyclic, and the memos hold many objects to look through
            self.learn({word for i in partly for word, ids in zip(split[i], found[i], strict=True) if ids is None})
            for i in partly:
                found[i] = map(self.memo.__getitem__, split[i])
            gc.enable()
        return [b"".join(ids) for ids in found]

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens of ``ids``, special ones included, joined by spaces."""
        return " ".join(map(self.names.__getitem__, ids))


MEMOS.append(WordEncoder._loaded)


def encoded(batches: Iterator[pa.RecordBatch], path: str, text: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches with the ids of their texts."""
    encoder = WordEncoder.load(path)
    for batch in slices(batches, text, keep_memos=True):
        yield batch, encoder.encode(batch.column(text).cast(pa.large_binary()).to_pylist())


def encode_texts(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and ``ids`` (array of int). Null and empty texts have no ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in encoded(batches, path):
            ends = np.cumsum([0, *(len(x) // 4 for x in found)], dtype=np.int64)
            ids = pa.array(np.frombuffer(b"".join(found), dtype=np.int32))
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), ids)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "ids"])

    bound_batches(docs.sparkSession)
    source = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_ids(df: DataFrame, path: str, ids_col: str = "ids", out_col: str = "decoded") -> DataFrame:
    """``df`` with the decoded text of ``ids_col`` in ``out_col``; null ids give null."""

    @F.pandas_udf("string")
    def decode(ids):
        encoder = WordEncoder.load(path)
        return ids.map(lambda x: None if x is None else encoder.decode(x.tolist()))

    return df.withColumn(out_col, decode(ids_col))


def document_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded: token counts and digests of ids and text."""
    path = vocabulary_path()
    out = decode_ids(encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), path), path)
    return out.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
