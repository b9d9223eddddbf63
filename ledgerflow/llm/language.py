"""Language identification with character language models.

Each language gets an interpolated Kneser-Ney model of four-character sequences,
kept in sorted arrays. A text belongs to the language whose model needs the fewest
bits per character; how clearly it wins over the others, on a scale calibrated on
labelled texts, is its score, and texts below a chosen score can be rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored
from ledgerflow.llm.words import slices

ORDER = 4
DISCOUNT = 0.75
UNKNOWN = "und"
# A language's model keeps at most this many of its most frequent sequences (8 bytes and a count each).
MODEL_GRAMS = 1_000_000
# Labelled texts that the score is calibrated on.
CALIBRATION_TEXTS = 2_000
_CHAR = np.uint64(16)


def _letters() -> np.ndarray:
    """For the first 65,536 code points: the code of a letter, or a space for everything else."""
    return np.array([i if chr(i).isalpha() else 32 for i in range(1 << 16)], dtype=np.uint64)


class _Alphabet:
    table: np.ndarray | None = None


def char_grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequences of ``ORDER`` characters ending at every character, the text of each, and which texts have a letter.

    Letters are lower-cased; any run of other characters counts as one space. Code
    points beyond 65,535 share codes.
    """
    if _Alphabet.table is None:
        _Alphabet.table = _letters()
    lower = [(t or "").lower() for t in texts]
    length = np.fromiter((len(t) + 1 for t in lower), dtype=np.int64, count=len(lower))
    code = np.frombuffer("".join(t + " " for t in lower).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    char = _Alphabet.table[code & 0xFFFF]
    far = code > 0xFFFF
    if far.any():
        char[far] = [c & 0xFFFF if chr(c).isalpha() else 32 for c in code[far].tolist()]
    owner = np.repeat(np.arange(len(lower)), length)
    blank = char == 32
    kept = ~blank
    kept[1:] |= ~blank[:-1]
    char, owner = char[kept], owner[kept]
    gram, first = char.copy(), np.searchsorted(owner, np.arange(len(lower)))
    for back in range(1, ORDER):
        before = np.full(len(char), 32, dtype=np.uint64)
        before[back:] = char[:-back]
        start = (first[:, None] + np.arange(back)).ravel()
        before[start[start < len(char)]] = 32
        gram |= before << np.uint64(16 * back)
    return gram, owner, np.bincount(owner[char != 32], minlength=len(lower)) > 0


@dataclass
class Level:
    """Counts of the sequences of one length, and of what follows each context."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    followers: np.ndarray

    @classmethod
    def of(cls, grams: np.ndarray, counts: np.ndarray) -> Level:
        contexts, first = np.unique(grams >> _CHAR, return_index=True)
        return cls(grams, counts, contexts, np.add.reduceat(counts, first), np.diff([*first, len(grams)]))


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


class KneserNey:
    """One language's model."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        order = np.argsort(grams)
        grams, counts = grams[order], counts[order].astype(np.float64)
        self.levels = [Level.of(grams, counts)]
        for n in range(ORDER - 1, 0, -1):  # shorter sequences count by how many different characters precede them
            grams, times = np.unique(grams & np.uint64((1 << 16 * n) - 1), return_counts=True)
            self.levels.insert(0, Level.of(grams, times.astype(np.float64)))

    def log_probability(self, grams: np.ndarray) -> np.ndarray:
        p = np.full(len(grams), 2.0**-16)
        for n, level in enumerate(self.levels, 1):
            gram = grams & np.uint64((1 << 16 * n) - 1)
            context = gram >> _CHAR
            total = _find(level.contexts, level.totals, context)
            own = np.maximum(_find(level.grams, level.counts, gram) - DISCOUNT, 0)
            rest = DISCOUNT * _find(level.contexts, level.followers, context)
            p = np.where(total > 0, (own + rest * p) / np.maximum(total, 1), p)
        return np.log(p)


class LanguageModels:
    """The models of all languages, and one table with the log-probabilities of every sequence any of them knows."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]], sharpness: float = 50.0):
        self.names = sorted(counts)
        self.models = [KneserNey(*counts[name]) for name in self.names]
        self.grams = np.unique(np.concatenate([m.levels[-1].grams for m in self.models]))
        self.table = np.stack([m.log_probability(self.grams) for m in self.models], axis=1).astype(np.float32)
        self.sharpness = sharpness

    def entropy(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text under each model, and which texts have a letter."""
        gram, owner, lettered = char_grams(texts)
        at = np.minimum(np.searchsorted(self.grams, gram), len(self.grams) - 1)
        new = np.flatnonzero(self.grams[at] != gram)
        out = np.zeros((len(texts), len(self.names)))
        size = np.maximum(np.bincount(owner, minlength=len(texts)), 1)
        for i, model in enumerate(self.models):
            value = self.table[at, i]
            value[new] = model.log_probability(gram[new])
            out[:, i] = -np.bincount(owner, weights=value, minlength=len(texts)) / size
        return out, lettered

    def share(self, entropy: np.ndarray) -> np.ndarray:
        """Weight of each language, summing to one."""
        weight = np.exp(-self.sharpness * (entropy - entropy.min(axis=1, keepdims=True)))
        return weight / weight.sum(axis=1, keepdims=True)

    def calibrate(self, texts: list[str], langs: list[str]) -> None:
        """Choose the sharpness under which the shares fit labelled texts best."""
        entropy, lettered = self.entropy(texts)
        truth = np.array([self.names.index(x) for x in langs])[lettered]
        rows, fits = np.arange(len(truth)), {}
        for sharpness in (1, 2, 4, 8, 16, 32, 64):
            self.sharpness = float(sharpness)
            fits[self.sharpness] = np.log(self.share(entropy[lettered])[rows, truth] + 1e-6).sum()
        self.sharpness = max(fits, key=fits.get)


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModels | None:
    """Models of every language in ``labelled``; None if no row has both a text and a language.

    Sequences are counted over all rows. Only the finished counts, of bounded size,
    reach the Spark driver.
    """
    source = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            langs = batch.column("lang").dictionary_encode()
            gram, owner, _ = char_grams(batch.column("text").to_pylist())
            which = langs.indices.to_numpy()[owner]
            for i, name in enumerate(langs.dictionary.to_pylist()):
                found, times = np.unique(gram[which == i], return_counts=True)
                columns = [pa.array([name] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(times)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "times"])

    found = source.mapInArrow(count, "lang string, gram long, times long")
    counts = stored(found.groupBy("lang", "gram").agg(F.sum("times").alias("times")))  # the texts are read once for all languages
    rows = []
    for (name,) in counts.select("lang").distinct().collect():
        top = counts.where(F.col("lang") == name).orderBy(F.desc("times"), "gram").limit(MODEL_GRAMS)
        table = top.select("gram", "times").toArrow()
        if table.num_rows:
            rows.append((name, (table.column("gram").to_numpy().view(np.uint64), table.column("times").to_numpy())))
    if not rows:
        return None
    models = LanguageModels(dict(rows))
    sample = source.where(F.col("lang").isin(models.names)).limit(CALIBRATION_TEXTS).toArrow()
    models.calibrate(sample.column("text").to_pylist(), sample.column("lang").to_pylist())
    return models


def identify(
    docs: DataFrame, models: LanguageModels | None, reject_below: float = 0.5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id``, ``lang_pred`` and ``score`` (0 to 1).

    Texts that are null or have no letter, and texts scoring under ``reject_below``,
    are ``und``. Without models every text is. Only the text is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in slices(batches, "text"):
            names, score = np.full(batch.num_rows, UNKNOWN, dtype=object), np.zeros(batch.num_rows)
            if known is not None and batch.num_rows:
                entropy, lettered = known.entropy(batch.column("text").to_pylist())
                share = known.share(entropy)
                score = np.where(lettered, share.max(axis=1), 0.0)
                sure = lettered & (score >= reject_below)
                names[sure] = np.array(known.names, dtype=object)[entropy.argmin(axis=1)[sure]]
            columns = [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    source = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    return source.mapInArrow(run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, by id, that models are never trained on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by models trained on three quarters of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    models = train(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs, models, reject_below=0.0).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"
    )
