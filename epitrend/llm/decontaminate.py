"""Find and remove passages of benchmark items in documents.

The items' normalised words form one generalised suffix automaton.  A document
is read once, word by word; the automaton's state always stands for the longest
run of words, ending here, that also occurs in some item.  Runs of at least a
window's length are hits, and so are whole items shorter than a window.

An automaton is built from a bounded number of item words.  A larger benchmark
is split over several, each of which reads all documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epitrend.llm.staging import staged, unused_name

#: Item words in one automaton; bounds what is sent to every executor (about 200 bytes a word).
MAX_AUTOMATON_WORDS = 500_000

#: Everything but digits, letters and bytes above ASCII separates words; A-Z become lower case.
_NORMALISED = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256)
)
_WORD = re.compile(rb"[^ ]+")


def normal_words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8, in order; none for null."""
    return text.encode("utf-8", "surrogatepass").translate(_NORMALISED).split() if text else []


class PassageAutomaton:
    """Suffix automaton over the word sequences of many items.

    ``next`` maps a state's following words to states, ``link`` leads to the
    next shorter context, ``length`` is the longest run a state stands for.
    """

    def __init__(self, items: Iterable[tuple[object, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        ends = []
        for name, words in items:
            if words:
                last = 0
                path = [last := self._extend(last, word) for word in words]
                ends.append((name, len(words), path))
        #: By state: the items of which a window, or all of a shorter item, ends there, with that length.
        self.items: dict[int, set] = {}
        self.short: dict[int, set[int]] = {}
        for name, size, path in ends:
            span = min(size, window)
            for state in path[span - 1 :]:
                while self.length[self.link[state]] >= span:
                    state = self.link[state]
                if size < window:
                    self.short.setdefault(state, set()).add(span)
                self.items.setdefault(state, set()).add((name, span))
        self.above = self._nearest_short()

    def _extend(self, last: int, word: bytes) -> int:
        """The state of the run that ends with ``word`` after ``last``."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        state = self._new({}, self.length[last] + 1, 0)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = state
            at = self.link[at]
        if at >= 0:
            target = self.next[at][word]
            self.link[state] = target if self.length[target] == self.length[at] + 1 else self._split(at, word, target)
        return state

    def _new(self, following: dict[bytes, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, at: int, word: bytes, target: int) -> int:
        """Part the shorter runs of ``target``, which also end elsewhere, from the longer."""
        part = self._new(dict(self.next[target]), self.length[at] + 1, self.link[target])
        self.link[target] = part
        while at >= 0 and self.next[at].get(word) == target:
            self.next[at][word] = part
            at = self.link[at]
        return part

    def _nearest_short(self) -> list[int]:
        """By state, the nearest context (itself included) that is a whole short item, or -1."""
        above = [-1] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            above[state] = state if state in self.short else above[self.link[state]]
        return above

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Runs of hit words as (start, end) in order without overlap, and the items found."""
        following, link, length, above, window = self.next, self.link, self.length, self.above, self.window
        spans: list[tuple[int, int]] = []
        found: dict[int, int] = {}
        state = size = 0

        def hit(start: int, end: int) -> None:
            while spans and spans[-1][1] >= start:
                start = min(start, spans.pop()[0])
            spans.append((start, end))

        for i, word in enumerate(words, 1):
            then = following[state].get(word)
            if then is None:
                while state and then is None:
                    state = link[state]
                    then = following[state].get(word)
                size = length[state]
                if then is None:
                    continue
            state = then
            size += 1
            if size >= window:
                at = state
                while length[link[at]] >= window:
                    at = link[at]
                found[at] = window
                hit(i - window, i)
            short = above[state]
            while short >= 0:
                # The text may match only the shorter runs that this state stands for.
                for span in self.short[short]:
                    if span <= size:
                        found[short] = max(span, found.get(short, 0))
                        hit(i - span, i)
                short = above[link[short]]
        return spans, {name for at, most in found.items() for name, span in self.items.get(at, ()) if span <= most}


def _automata(items: DataFrame, item_col: str, text_col: str, window: int) -> Iterator[PassageAutomaton]:
    """Automata that together hold all items, each of a bounded number of words."""
    group, words = [], 0
    for row in items.select(item_col, text_col).where(F.col(text_col).isNotNull()).toLocalIterator():
        own = normal_words(row[1])
        # An item beyond the bound is cut into parts that overlap by a window less one word.
        step = max(MAX_AUTOMATON_WORDS, window)
        for start in range(0, max(1, len(own) - window + 1), step):
            part = own[start : start + step + window - 1]
            if group and words + len(part) > MAX_AUTOMATON_WORDS:
                yield PassageAutomaton(group, window)
                group, words = [], 0
            group.append((row[0], part))
            words += len(part)
    yield PassageAutomaton(group, window)


_FOUND = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType()))),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)
#: The same with what is left of the text.
_CUT = T.StructType([*_FOUND.fields, T.StructField("left", T.StringType())])


def find_passages(
    docs: DataFrame, items: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
    window: int = 10, found_col: str = "_found", cut: bool = False,
) -> DataFrame:
    """``docs`` with a struct ``found_col`` for each row.

    It holds ``n_words``, ``spans`` (runs of hit words as [start, end), in order
    and apart) and ``items`` (ids of the items with an occurring window, as
    sorted strings), and with ``cut`` also ``left``, the text without the
    characters from each span's first word to its last (null stays null).  Words
    are runs of digits, letters and characters beyond ASCII, A-Z in lower case.
    An item shorter than ``window`` words is one window; items and documents
    without words, or null, match nothing.  Equal items are all reported; without
    items there are no hits.
    """
    spark = docs.sparkSession
    shared = None
    for automaton in _automata(items, item_col, item_text_col, window):
        earlier = F.lit(None).cast(_CUT if cut else _FOUND)
        if shared is not None:  # one automaton at a time is in memory
            docs = staged(docs, "passages")
            shared.destroy()
            earlier = F.col(found_col)
        shared = spark.sparkContext.broadcast(automaton)
        docs = docs.withColumn(found_col, _scanner(shared, cut)(F.col(text_col), earlier))
    return docs


def _scanner(automaton: Broadcast, cut: bool):
    """One function per pass: it scans, adds what earlier passes found, and cuts."""

    @F.pandas_udf(_CUT if cut else _FOUND)
    def scan(texts: pd.Series, earlier: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for text, before_spans, before_items in zip(texts, earlier["spans"], earlier["items"]):
            words = normal_words(text)
            spans, names = automaton.value.scan(words)
            names = {str(x) for x in names}
            if before_spans is not None and len(before_spans):
                spans = _united([*spans, *((int(s), int(e)) for s, e in before_spans)])
                names |= set(before_items)
            rows.append((len(words), spans, sorted(names), *([_without(text, spans)] if cut else [])))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items", *(["left"] if cut else [])])

    # So marked, a filter on the result stays above it instead of scanning every text again.
    return scan.asNondeterministic()


def _united(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Runs in order and apart that cover the same words."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and out[-1][1] >= start:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def _without(text: str | None, spans: list[tuple[int, int]]) -> str | None:
    """The text without the characters from a span's first word to its last."""
    if not spans or text is None:
        return text
    raw = text.encode("utf-8", "surrogatepass")
    words = [m.span() for m in _WORD.finditer(raw.translate(_NORMALISED))]
    kept, at = [], 0
    for start, end in spans:
        kept.append(raw[at : words[start][0]])
        at = words[end - 1][1]
    return b"".join([*kept, raw[at:]]).decode("utf-8", "surrogatepass")


def remove_passages(
    docs: DataFrame, items: DataFrame, text_col: str = "text", window: int = 10, max_coverage: float = 0.5, **columns: str
) -> DataFrame:
    """``docs`` without benchmark passages, in the same columns.

    Hit runs are cut out of the text.  A document of which more than
    ``max_coverage`` of the words are hit is left out, since little but the
    benchmark would remain.  Documents without hits stay as they are, null
    texts included.
    """
    name = unused_name(docs, "found")
    found = find_passages(docs, items, text_col, window=window, found_col=name, cut=True, **columns)
    hits = F.aggregate(f"{name}.spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    left = found.where(hits <= max_coverage * F.col(f"{name}.n_words"))
    return left.withColumn(text_col, F.col(f"{name}.left")).select(docs.columns)


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that lie in ten consecutive words of a benchmark item, and those items."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{root}/benchmark.parquet")
    found = find_passages(docs, items).select("doc_id", "_found.*")
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
