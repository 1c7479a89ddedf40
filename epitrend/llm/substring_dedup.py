"""Remove byte strings of a given length that occur more than once in a corpus.

In suffix order, equal strings are neighbours.  A corpus is too large to sort
as one, so strings that can be equal are brought together first: every window
of ``length`` bytes names its anchor, the gram with the smallest hash inside
it, and equal windows name equal anchors.  Consecutive windows mostly share
their anchor, and travel as one stretch of text.

* An anchor that occurs once has no repeated windows.
* Stretches that are equal as a whole repeat in all their windows.
* Other stretches of one anchor are sorted by suffix.  For each window the
  previous and the next smaller position in that order are the earlier places
  that match it longest, and the same from the end gives the later ones.
* An anchor with very many different stretches is spread over tasks: its
  windows are counted by 128-bit digests instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitrend.llm.shingles import BLOCK, prefix_sums, span_hashes
from epitrend.llm.staging import staged

#: Different stretches of one anchor that one task sorts; anchors with more are counted by digests.
STRETCHES_PER_TASK = 1_024


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    rows = -(-len(values) // width)
    padded = np.full(rows * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(rows, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(after[:count], before[width - 1 : width - 1 + count])


def anchored_stretches(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Stretches of all texts in parts: text position, first and last window, anchor and digest.

    Every window of ``length`` bytes lies in exactly one stretch.
    """
    gram = max(1, length // 4)
    width = length - gram + 1
    group: list[tuple[int, int, bytes]] = []

    def stretches() -> tuple[np.ndarray, ...]:
        data = np.frombuffer(b"".join(x for *_, x in group), dtype=np.uint8)
        sizes = np.array([len(x) for *_, x in group])
        begin = np.cumsum(sizes) - sizes
        total = prefix_sums(data)
        at = np.arange(len(data) - gram + 1)
        hashes = span_hashes(total, at, at + gram)
        # The position in the low bits makes the first of equal grams the anchor.
        ranked = (hashes & ~np.uint64(2 * BLOCK - 1)) | at.astype(np.uint64)
        anchor = (_window_minimum(ranked, width) & np.uint64(2 * BLOCK - 1)).astype(np.int64)
        part = np.repeat(np.arange(len(group)), sizes)[: len(anchor)]
        inside = np.flatnonzero(np.arange(len(anchor)) + length <= (begin + sizes)[part])
        new = np.r_[True, (anchor[inside[1:]] != anchor[inside[:-1]]) | (part[inside[1:]] != part[inside[:-1]])]
        first = inside[new]
        last = inside[np.r_[np.flatnonzero(new)[1:] - 1, len(inside) - 1]]
        of = part[first]
        shift = np.array([start for _, start, _ in group])[of] - begin[of]
        text = np.array([i for i, *_ in group])[of]
        return text, first + shift, last + shift, hashes[anchor[first]], span_hashes(total, first, last + length)

    size = 0
    for i, text in enumerate(texts):
        # Long texts are cut into blocks that share all but one byte of a window.
        for start in range(0, len(text) - length + 1, BLOCK - length):
            piece = text[start : start + BLOCK - 1]
            if size + len(piece) > BLOCK:
                yield stretches()
                group, size = [], 0
            group.append((i, start, piece))
            size += len(piece)
    if group:
        yield stretches()


def _previous_smaller(values: list[int]) -> list[int]:
    """For each value, where the nearest smaller one before it stands, or -1."""
    found, stack = [], []
    for i, value in enumerate(values):
        while stack and values[stack[-1]] > value:
            stack.pop()
        found.append(stack[-1] if stack else -1)
        stack.append(i)
    return found


def longest_previous(order: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Length of the longest match of each position with a smaller one.

    ``order`` has the positions in suffix order, ``common`` how many bytes each
    shares with the one before it.  The best earlier match of a position is its
    previous or its next smaller one in that order, and shares with it the least
    of what lies between.
    """
    n = len(order)
    longest = np.zeros(n, dtype=np.int64)
    # Positions that share nothing with their neighbours need no search.
    near = np.flatnonzero(common > 0)
    for start, stop in _runs(near):
        own = order[start - 1 : stop].tolist()
        shared = common[start - 1 : stop].tolist()
        for values, between in ((own, shared), (own[::-1], [0, *shared[:0:-1]])):
            best = _least_between(between, _previous_smaller(values))
            longest[values] = np.maximum(longest[values], best)
    return longest


def _runs(positions: np.ndarray) -> list[tuple[int, int]]:
    """Consecutive positions as (first, after the last)."""
    if not len(positions):
        return []
    cuts = np.flatnonzero(np.diff(positions) > 1)
    return list(zip(positions[np.r_[0, cuts + 1]].tolist(), (positions[np.r_[cuts, len(positions) - 1]] + 1).tolist()))


def _least_between(shared: list[int], previous: list[int]) -> list[int]:
    """The least of ``shared`` after each one's ``previous`` up to itself; 0 without one."""
    least: list[int] = []
    for i, stop in enumerate(previous):
        value, at = shared[i], i - 1
        # What lies between was itself measured back to its own previous smaller value.
        while at > stop:
            value = min(value, least[at])
            at = previous[at]
        least.append(value if stop >= 0 else min(value, shared[i]))
    return [v if p >= 0 else 0 for v, p in zip(least, previous)]


def _shared_with_previous(suffixes: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many bytes each suffix shares with the one before it in order, at most their width."""
    common = np.zeros(len(order), dtype=np.int64)
    for at in range(1, len(order), 1 << 14):
        own = order[at - 1 : at + (1 << 14)]
        differ = suffixes[own[1:]] != suffixes[own[:-1]]
        common[at : at + len(differ)] = np.where(differ.any(axis=1), differ.argmax(axis=1), suffixes.shape[1])
    return common


def repeated_windows(stretches: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    """For each stretch, its runs of windows (first, last) that occur at another place too."""
    counts = np.array([len(s) - length + 1 for s in stretches])
    data = np.frombuffer(b"".join(stretches), dtype=np.uint8)
    begin = np.cumsum([0, *map(len, stretches)])[:-1]
    start = np.concatenate([b + np.arange(c) for b, c in zip(begin, counts)])
    # A window whose hash occurs once has no equal and needs no place in the order.
    total = [prefix_sums(np.frombuffer(s, dtype=np.uint8)) for s in stretches]
    hashes = np.concatenate([span_hashes(t, np.arange(c), np.arange(c) + length) for t, c in zip(total, counts)])
    _, which, often = np.unique(hashes, return_inverse=True, return_counts=True)
    some = np.flatnonzero(often[which] > 1)
    repeated = np.zeros(len(start), dtype=bool)
    if len(some):
        suffixes = np.lib.stride_tricks.sliding_window_view(data, length)[start[some]]
        order = np.argsort(suffixes.view(f"S{length}").ravel(), kind="stable")
        common = _shared_with_previous(suffixes, order)
        earlier = longest_previous(order, common)
        # Numbered from the end, later places become earlier ones.
        later = longest_previous(len(order) - 1 - order, common)[::-1]
        repeated[some] = np.maximum(earlier, later) >= length
    offsets = np.cumsum(counts) - counts
    return [[(a, b - 1) for a, b in _runs(np.flatnonzero(repeated[o : o + c]))] for o, c in zip(offsets, counts)]


def _cut(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    """What is left of a text, the bytes removed, and in how many runs."""
    kept, at, runs, end = [], 0, 0, -1
    for start, stop in sorted(spans):
        if start > end:
            kept.append(text[at:start])
            runs += 1
        end = at = max(end, stop)
    left = b"".join([*kept, text[at:]])
    return left, len(text) - len(left), runs


def drop_repeated_strings(
    docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text",
    stretches_per_task: int = STRETCHES_PER_TASK,
) -> DataFrame:
    """``doc_id``, ``kept`` (bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` of every row.

    Every byte goes that lies in a string of ``length`` bytes which also starts
    anywhere else, in the same text or another, so all copies go.  Texts are
    UTF-8, null is empty, and matches never cross texts.  ``n_spans`` counts the
    removed runs.  Rows that repeat an id are texts of their own.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"), text.cast("binary").alias("text"), F.xxhash64(text).alias("t1"), F.xxhash64(F.lit("text"), text).alias("t2")
    )
    long = rows.where(F.length("text") >= length)

    def find_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            t1, t2 = batch["t1"].to_numpy(), batch["t2"].to_numpy()
            for of, first, last, anchor, digest in anchored_stretches(batch["text"].tolist(), length):
                yield pd.DataFrame(
                    {"t1": t1[of], "t2": t2[of], "first": first, "last": last, "anchor": anchor.view(np.int64), "digest": digest.view(np.int64)}
                )

    all_stretches = staged(
        long.select("text", "t1", "t2").mapInPandas(find_stretches, "t1 long, t2 long, first int, last int, anchor long, digest long"),
        "stretches",
    )
    # Tables that a join meets are written out first, so that Spark can split a frequent key.
    shared = staged(all_stretches.groupBy("anchor").count().where("count > 1").select("anchor"), "shared-anchors")
    stretches = staged(all_stretches.join(shared, "anchor"), "shared-stretches")
    # One place stands for all equal stretches.
    kinds = staged(
        stretches.groupBy("anchor", "digest").agg(F.count("*").alias("places"), *[F.first(c).alias(c) for c in ("t1", "t2", "first", "last")]),
        "stretch-kinds",
    )
    several = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    wanted = (
        kinds.join(several, "anchor")
        .groupBy("t1", "t2")
        .agg(F.collect_list(F.struct("anchor", "digest", "kinds", "first", "last")).alias("wanted"))
    )
    texts = long.groupBy("t1", "t2").agg(F.first("text").alias("text")).join(wanted, ["t1", "t2"])
    compared = staged(
        texts.select("text", F.explode("wanted").alias("w")).select(
            "w.anchor", "w.digest", "w.kinds", F.expr(f"substring(text, w.first + 1, w.last - w.first + {length})").alias("bytes")
        ),
        "compared-stretches",
    )

    def sort_suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def found(anchor: int, digests: list[int], own: list[bytes]) -> pd.DataFrame:
            runs = [(anchor, d, a, b) for d, r in zip(digests, repeated_windows(own, length)) for a, b in r]
            return pd.DataFrame(runs, columns=["anchor", "digest", "from", "to"])

        now, digests, own = None, [], []
        for batch in batches:
            for anchor, digest, stretch in batch.itertuples(index=False):
                if anchor != now:
                    if own:
                        yield found(now, digests, own)
                    now, digests, own = anchor, [], []
                digests.append(digest)
                own.append(stretch)
        if own:
            yield found(now, digests, own)

    runs = "anchor long, digest long, from int, to int"
    few = (
        compared.where(F.col("kinds") <= stretches_per_task)
        .select("anchor", "digest", "bytes")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "digest")
        .mapInPandas(sort_suffixes, runs)
    )

    def digest_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for anchor, digest, stretch in batch.itertuples(index=False):
                total = prefix_sums(np.frombuffer(stretch, dtype=np.uint8))
                at = np.arange(len(stretch) - length + 1)
                half = length // 2
                yield pd.DataFrame(
                    {
                        "w1": span_hashes(total, at, at + half).view(np.int64),
                        "w2": span_hashes(total, at + half, at + length).view(np.int64),
                        "anchor": anchor, "digest": digest, "from": at, "to": at,
                    }
                )

    windows = (
        compared.where(F.col("kinds") > stretches_per_task)
        .select("anchor", "digest", "bytes")
        .mapInPandas(digest_windows, f"w1 long, w2 long, {runs}")
    )
    again = staged(windows.groupBy("w1", "w2").agg(F.count("*").alias("n")).where("n > 1").select("w1", "w2"), "repeated-windows")
    many = windows.join(again, ["w1", "w2"]).select("anchor", "digest", "from", "to")

    span = lambda start, stop: F.struct(start.cast("int").alias("start"), stop.cast("int").alias("stop")).alias("span")
    whole = stretches.join(kinds.where("places > 1").select("anchor", "digest"), ["anchor", "digest"]).select(
        "t1", "t2", span(F.col("first"), F.col("last") + length)
    )
    parts = stretches.join(few.union(many), ["anchor", "digest"]).select(
        "t1", "t2", span(F.col("first") + F.col("from"), F.col("first") + F.col("to") + length)
    )
    spans = staged(whole.union(parts).groupBy("t1", "t2").agg(F.collect_set("span").alias("spans")), "repeated-spans")

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [
                _cut(text, [] if spans is None else [(s["start"], s["stop"]) for s in spans])
                for text, spans in zip(batch["text"], batch["spans"])
            ]
            kept, removed, runs = zip(*found) if found else ((), (), ())
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "kept": kept, "n_bytes": [len(t) for t in batch["text"]], "n_removed": removed, "n_spans": runs}
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return (
        rows.join(spans, ["t1", "t2"], "left")
        .select("doc_id", "text", "spans")
        .mapInPandas(remove, f"doc_id {kind}, kept binary, n_bytes long, n_removed long, n_spans long")
    )


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of every document that lie in repeated strings of 400 bytes, and a digest of the rest."""
    found = drop_repeated_strings(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
