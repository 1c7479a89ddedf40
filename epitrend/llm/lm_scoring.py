"""Score texts with an interpolated modified Kneser-Ney n-gram model of the corpus.

Spark counts the n-grams: every task merges those of its texts, and each range
of n-gram hashes is merged by one task, which saves it as sorted arrays.  An
n-gram's context and its ending are counted in the same way, level by level
down to single words.  Scoring tasks map the saved arrays into memory and look
up a block of texts at a time, so they hold no part of the model themselves.

The files lie below ``spark.checkpoint.dir``, which the executors must be able
to open as a folder (a mounted share on a cluster).
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import unquote, urlparse

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitrend.llm.quality import held_out
from epitrend.llm.shingles import mix, word_hashes
from epitrend.llm.staging import fresh_folder, staged

#: Words counted at a time: the more, the fewer counts travel; the work arrays take about 150 bytes for each.
WORDS_AT_ONCE = 1_000_000
#: Words scored at a time, with more arrays for each.
WORDS_SCORED_AT_ONCE = 250_000
#: Bytes of text whose n-grams one saved range holds on average.
BYTES_PER_RANGE = 16 << 20

_END = np.uint64(0x9E3779B97F4A7C15)  # stands for the end of a text among the words' hashes
_ROWS = "kind int, level int, range int, data binary"
#: Kinds of such rows: counted words or n-grams, what follows contexts, and how many n-grams have low counts.
_GRAMS, _CONTEXTS, _SEEN = range(3)


def _open_folder(path: str) -> str:
    """The folder as the file system names it."""
    parsed = urlparse(path)
    if parsed.scheme not in ("", "file"):
        raise ValueError(f"the model needs a checkpoint folder that executors can open as files, not {path}")
    return unquote(parsed.path) if parsed.scheme else path


def _save(path: str, array: np.ndarray) -> None:
    """Write an array whole or not at all; a task that runs again leaves the same file."""
    part = f"{path}.{uuid.uuid4().hex}"
    with open(part, "wb") as f:
        np.save(f, array)
    os.replace(part, path)


@dataclass(frozen=True)
class HashTables:
    """Tables of counts by 64-bit hash, each cut into ranges by the highest ``bits``."""

    folder: str
    bits: int

    def ranges(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(64 - self.bits)).astype(np.int64) if self.bits else np.zeros(len(keys), dtype=np.int64)

    def save(self, name: str, part: int, keys: np.ndarray, values: np.ndarray) -> None:
        _save(f"{self.folder}/{name}-{part}-keys.npy", keys)
        _save(f"{self.folder}/{name}-{part}-values.npy", values.astype(np.min_scalar_type(values.max(initial=0))))

    def find(self, name: str, keys: np.ndarray, width: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Values of each key (zeros if absent), and its place within its range (-1 if absent)."""
        some, back = np.unique(keys, return_inverse=True)
        values, place = np.zeros((len(some), width), dtype=np.int64), np.full(len(some), -1, dtype=np.int64)
        parts = self.ranges(some)
        starts = np.flatnonzero(np.diff(parts, prepend=-1))
        for start, stop in zip(starts, np.r_[starts[1:], len(some)]):
            path = f"{self.folder}/{name}-{parts[start]}"
            if not os.path.exists(f"{path}-values.npy"):
                continue
            # Mapped for this block only, so that pages read earlier don't stay with the worker.
            known = np.load(f"{path}-keys.npy", mmap_mode="r")
            at = np.searchsorted(known, some[start:stop])
            hit = np.flatnonzero(known[np.minimum(at, len(known) - 1)] == some[start:stop])
            values[start + hit] = np.load(f"{path}-values.npy", mmap_mode="r")[at[hit]]
            place[start + hit] = at[hit]
        return values[back], place[back]


def _blocks(texts: Iterable[str | None], words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes of texts, each with its end, and their lengths; a block at a time."""
    group, size = [], 0
    for own in word_hashes(texts):
        group.append(np.append(own, _END))
        size += len(own) + 1
        if size >= words:
            yield np.concatenate(group), np.array([len(x) for x in group])
            group, size = [], 0
    if group:
        yield np.concatenate(group), np.array([len(x) for x in group])


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, the sums of their values, and where each first stands."""
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.r_[True, keys[order[1:]] != keys[order[:-1]]]) if len(keys) else np.zeros(0, dtype=np.int64)
    summed = np.add.reduceat(values[order], starts, axis=0) if len(keys) else values
    return keys[order[starts]], summed, order[starts]


def _rows(tables: HashTables, kind: int, level: int, keys: np.ndarray, records: np.ndarray) -> pd.DataFrame:
    """Records dealt out by the ranges of their keys, one row for each range; keys are sorted."""
    parts = tables.ranges(keys)
    starts = np.flatnonzero(np.diff(parts, prepend=-1))
    stops = np.r_[starts[1:], len(keys)]
    data = [records[a:b].tobytes() for a, b in zip(starts, stops)]
    return pd.DataFrame({"kind": kind, "level": level, "range": parts[starts], "data": data})


def _gram_hashes(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the context (all but the last word) and of the whole of each row of word ids."""
    value = np.full(len(ids), ids.shape[1], dtype=np.uint64)
    context = value
    for column in ids.T:
        context = value
        value = mix(value * np.uint64(0x9E3779B97F4A7C15) + column.astype(np.uint64))
    return mix(context), value


@dataclass(frozen=True)
class NgramModel:
    """Saved counts of an n-gram model and its discounts by level."""

    tables: HashTables
    order: int
    #: Word ids before each range of the vocabulary.
    before: np.ndarray
    words: int
    tokens: int
    discounts: dict[int, np.ndarray]

    def ids(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word ids and training counts; unknown words share the id after the last."""
        count, place = self.tables.find("words", hashes)
        return np.where(place >= 0, self.before[self.tables.ranges(hashes)] + place, self.words), count[:, 0]

    def grams(self, ids: np.ndarray, sizes: np.ndarray, length: int) -> np.ndarray:
        """The ``length`` word ids that end at each word; before a text stands a mark of its own."""
        begin = np.repeat(np.cumsum(sizes) - sizes, sizes)
        at = np.arange(len(ids))
        columns = [np.where(at - back >= begin, ids[np.maximum(at - back, 0)], self.words + 1) for back in range(length - 1, -1, -1)]
        return np.stack(columns, axis=1)

    def probabilities(self, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Probability of each word after those before it in its text."""
        # Every word of the vocabulary, or an unknown one, is equally likely before anything is counted.
        p = np.full(len(ids), 1 / (self.words + 1))
        for level in range(1, self.order + 1):
            context, gram = _gram_hashes(self.grams(ids, sizes, level))
            count = self.tables.find(f"grams{level}", gram)[0][:, 0]
            total, *kinds = self.tables.find(f"contexts{level}", context, 4)[0].T
            discount = self.discounts[level]
            kept = np.maximum(count - discount[np.minimum(count, 3)], 0)
            spared = sum(discount[i] * n for i, n in enumerate(kinds, 1))
            # A context never seen leaves the shorter one's probability as it is.
            p = np.where(total > 0, (kept + spared * p) / np.maximum(total, 1), p)
        return p


def modified_discounts(seen: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and 3 or more, given how many n-grams have counts 1 to 4."""
    n = np.maximum(seen[:4].astype(float), 1e-9)
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0.0, *(np.clip(i - (i + 1) * y * n[i] / n[i - 1], 0, i) for i in (1, 2, 3))])


def train_ngrams(texts: DataFrame, text_col: str = "text", order: int = 2) -> NgramModel:
    """Count all n-grams up to ``order`` in every text of the table.

    Words are runs of anything but ASCII blanks, A-Z in lower case; each text has
    one end after its words, null like an empty one.
    """
    spark = texts.sparkSession
    source = texts.select(F.col(text_col).alias("text"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    folder = _open_folder(fresh_folder(spark, "ngrams"))
    os.makedirs(folder)
    tables = HashTables(folder, max(0, int(size // BYTES_PER_RANGE).bit_length()))

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for hashes, _ in _blocks(batch["text"], WORDS_AT_ONCE):
                keys, counts = np.unique(hashes, return_counts=True)
                yield _rows(tables, _GRAMS, 0, keys, np.stack([keys, counts.astype(np.uint64)], axis=1))

    def save_words(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found = np.concatenate([np.frombuffer(x, dtype=np.uint64).reshape(-1, 2) for x in rows["data"]])
        keys, counts, _ = _sums(found[:, 0], found[:, 1].astype(np.int64))
        tables.save("words", key[0], keys, counts[:, None])
        return pd.DataFrame({"range": [key[0]], "words": [len(keys)], "tokens": [counts.sum()]})

    ranges = source.mapInPandas(count_words, _ROWS).groupBy("range").applyInPandas(save_words, "range int, words long, tokens long").collect()
    in_range = np.zeros(1 << tables.bits, dtype=np.int64)
    for r in ranges:
        in_range[r["range"]] = r["words"]
    words = int(in_range.sum())
    model = NgramModel(tables, order, np.cumsum(in_range) - in_range, words, sum(r["tokens"] for r in ranges), {})
    id_type = np.dtype(np.uint32 if words < 2**32 - 2 else np.uint64)

    def gram_rows(level: int, ids: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
        """Distinct n-grams with their counts, as rows for the tasks that save them."""
        keys, counts, first = _sums(_gram_hashes(ids)[1], counts)
        return _rows(tables, _GRAMS, level, keys, np.column_stack([ids[first], counts]).astype(id_type))

    def count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for hashes, sizes in _blocks(batch["text"], WORDS_AT_ONCE):
                yield gram_rows(order, model.grams(model.ids(hashes)[0], sizes, order), np.ones(len(hashes), dtype=np.int64))

    def save(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """Merge and save one range of n-grams or contexts; returns what follows from its n-grams."""
        kind, level, part = key
        if kind == _CONTEXTS:
            found = np.concatenate([np.frombuffer(x, dtype=np.int64).reshape(-1, 5) for x in rows["data"]])
            tables.save(f"contexts{level}", part, *_sums(found[:, 0].view(np.uint64), found[:, 1:])[:2])
            return pd.DataFrame({"kind": [], "level": [], "range": [], "data": []})
        found = np.concatenate([np.frombuffer(x, dtype=id_type).reshape(-1, level + 1) for x in rows["data"]])
        ids, counts = found[:, :-1], found[:, -1].astype(np.int64)
        keys, counts, first = _sums(_gram_hashes(ids)[1], counts)
        tables.save(f"grams{level}", part, keys, counts[:, None])
        ids = ids[first]
        seen = np.bincount(np.minimum(counts, 5), minlength=6)[1:5]
        kinds = np.column_stack([counts, counts == 1, counts == 2, counts > 2]).astype(np.int64)
        contexts, sums, _ = _sums(_gram_hashes(ids)[0], kinds)
        out = [
            pd.DataFrame({"kind": [_SEEN], "level": [level], "range": [part], "data": [seen.tobytes()]}),
            _rows(tables, _CONTEXTS, level, contexts, np.column_stack([contexts.view(np.int64), sums])),
        ]
        if level > 1:  # a shorter n-gram counts the different words before it
            out.append(gram_rows(level - 1, ids[:, 1:], np.ones(len(ids), dtype=np.int64)))
        return pd.concat(out)

    rows = source.mapInPandas(count_grams, _ROWS)
    for level in range(order, -1, -1):
        rows = staged(rows.where(F.col("kind") != _SEEN).groupBy("kind", "level", "range").applyInPandas(save, _ROWS), "ngram-counts")
        if level:
            seen = [np.frombuffer(r[0], dtype=np.int64) for r in rows.where(F.col("kind") == _SEEN).select("data").collect()]
            model.discounts[level] = modified_discounts(np.sum(seen, axis=0) if seen else np.zeros(4))
    return model


def score_texts(docs: DataFrame, model: NgramModel, text_col: str = "text", columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``columns`` of every row with the model's score of its text.

    ``n_tokens`` counts the words and the end, ``n_known`` those seen in training.
    ``score`` is the text's log10 probability, ``base_score`` the one by single
    word counts with 0.1 added to each.  Null is scored like an empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [docs.schema[c] for c in columns]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + ["n_tokens long, n_known long, base_score double, score double"])

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for batch in batches:
            at = 0
            for hashes, sizes in _blocks(batch["_text"], WORDS_SCORED_AT_ONCE):
                ids, count = known.ids(hashes)
                text = np.repeat(np.arange(len(sizes)), sizes)
                base = np.log10((count + 0.1) / (known.tokens + 0.1 * (known.words + 1)))
                found = {
                    "n_tokens": sizes,
                    "n_known": np.bincount(text, count > 0, len(sizes)).astype(np.int64),
                    "base_score": np.bincount(text, base, len(sizes)),
                    "score": np.bincount(text, np.log10(known.probabilities(ids, sizes)), len(sizes)),
                }
                yield batch.iloc[at : at + len(sizes)].drop(columns="_text").reset_index(drop=True).assign(**found)
                at += len(sizes)

    return docs.select(*columns, F.col(text_col).alias("_text")).mapInPandas(score, schema)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model score of every document, from a model of nine tenths of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", held_out("doc_id", 10, 0).alias("held_out"))
    model = train_ngrams(docs.where("not held_out"))
    scored = score_texts(docs, model, columns=("doc_id", "held_out"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
