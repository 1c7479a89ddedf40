"""Group documents whose shingle sets have a Jaccard similarity above a limit.

Two similar sets differ in few shingles.  The shingle universe is split by hash
into segments, more than the sets may differ in, so at least one segment holds
the same shingles of both.  Each set therefore sends one signature per segment;
sets without a common signature are never compared.  How many segments there
are follows from a band of set sizes.  Where small segments would often agree
by accident, some are made larger and also signed with each one shingle left
out, which covers two differences at once; the cheapest mix for the band's
number of sets is chosen.

Of the sets with a rare signature every pair is tied, unless bit parities show that
the two differ too much.  Frequent signatures come from passages that many texts
share.  Similar sets agree in more segments than a few, so a set with only a few
frequent signatures meets its partners by a rare one; the others are all tied to
the smallest.
Sets tied this way form families.  All pairs of a family are checked exactly,
tile by tile: parities refute nearly all that differ too much, and the shingles
themselves decide the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epitrend.llm.components import connected_components, join_labels
from epitrend.llm.shingles import mix, shingle_sets
from epitrend.llm.staging import staged, unused_name

#: Shingles of a family in one tile on average (8 bytes each); a task holds two tiles.
TILE_SHINGLES = 2_000_000
#: Sets with one signature, up to which their pairs are tied one by one.
RARE = 8
#: Bits for each shingle, at least, in the parities that tell such pairs apart.
_SKETCH = 2
#: Each band's largest size over its smallest.
_BAND = 1.35
#: Shingles of an enlarged segment over those of a plain one.
_WIDER = 3
#: What one accidental pair costs, in signatures.
_ACCIDENT = 50.0
#: Bits in one of Spark's bitmaps, and the bitmaps used to mark ids, at most (8 MB).
_BITMAP = 32_768
_BITMAPS = 2_048


@dataclass(frozen=True)
class Similarity:
    """A pair is similar if ``whole`` * intersection >= ``part`` * union."""

    part: int
    whole: int

    def most_differences(self, sizes: int) -> int:
        """Shingles in exactly one of two similar sets, at most, given the sum of their sizes."""
        return sizes * (self.whole - self.part) // (self.whole + self.part)


@dataclass(frozen=True)
class Band:
    """Set sizes from ``least`` to ``most`` and their segments.

    ``spare`` of the plain segments are more than the differences need.  Two
    similar sets then agree in more than ``spare`` of them, so a set with no
    more empty ones than that need not sign those.
    """

    least: int
    most: int
    plain: int
    wide: int
    spare: int


def size_bands(limit: Similarity, sets: dict[int, int], largest: int) -> list[Band]:
    """Bands up to the ``largest`` set; ``sets`` counts the sets of each band by its index."""
    bands, least = [], 1
    while least <= largest:
        most = max(least, int(least * _BAND))
        differences = limit.most_differences(2 * most)
        # Every mix of wide and spare segments on a grid; the plain ones make up the rest.
        few = np.unique(np.linspace(0, (differences + 1) // 2, 40).astype(int))
        more = np.unique(np.r_[0, np.geomspace(1, 20 + differences / 5, 30).astype(int)])
        wide, spare = (x.ravel() for x in np.meshgrid(few, more))
        plain = differences + 1 - 2 * wide + spare
        mean = least / (plain + _WIDER * wide)
        # Sets agree by accident where both sign empty segments, plain or wide, or as good as empty wide ones.
        empty = plain * np.exp(-mean)
        often = np.exp(-np.maximum(0, spare + 1 - empty) ** 2 / (2 * (empty + spare / 3 + 1e-9)))
        accidents = np.minimum(plain, 1) * often**2 + wide * (np.exp(-_WIDER * mean) * (1 + _WIDER * mean)) ** 2
        cost = plain + wide * (_WIDER * mean + 1) + _ACCIDENT * sets.get(len(bands), 0) * accidents
        best = int(np.argmin(cost))
        bands.append(Band(least, most, int(plain[best]), int(wide[best]), int(spare[best])))
        least = most + 1
    return bands


def _band_of(bands: list[Band], sizes: np.ndarray) -> np.ndarray:
    return np.searchsorted([b.most for b in bands], sizes)


def _sign(shingles: np.ndarray, owner: np.ndarray, sizes: np.ndarray, band: np.ndarray, bands: list[Band]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of sets, the position of each one's set, and what that set can spare.

    The last is the band and, in the lower 32 bits, how many signatures of it the
    set can do without; -1 for signatures that it needs.

    ``shingles`` are those of all sets in turn, sorted within each; ``owner``
    names the set of each shingle and ``band`` the band each set is signed for.
    """
    plain, wide, spare = np.array([(b.plain, b.wide, b.spare) for b in bands])[band].T
    units = plain + _WIDER * wide
    segments = plain + wide
    first = np.cumsum(segments) - segments
    # High bits pick the unit, so sorted shingles come segment by segment.
    unit = ((shingles >> np.uint64(32)) * units[owner].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    own_plain = plain[owner]
    segment = first[owner] + np.where(unit < own_plain, unit, own_plain + (unit - own_plain) // _WIDER)
    value = mix(shingles)
    total = np.zeros(int(segments.sum()), dtype=np.uint64)
    starts = np.flatnonzero(np.diff(segment, prepend=-1))
    total[segment[starts]] = np.add.reduceat(value, starts)
    sets = np.repeat(np.arange(len(sizes)), segments)
    blank = np.ones(len(total), dtype=bool)
    blank[segment[starts]] = False
    is_plain = np.arange(len(total)) - first[sets] < plain[sets]
    blank &= is_plain
    room = spare - np.bincount(sets, blank, minlength=len(sizes)).astype(np.int64)
    signed = ~blank | (room < 0)[sets]
    can_spare = np.where(is_plain & (room >= 0)[sets], ((band << 32) + room)[sets], -1)
    # The same shingles in another segment or band must not agree.
    place = mix((band[sets].astype(np.uint64) << np.uint64(32)) + (np.arange(len(total)) - first[sets]).astype(np.uint64) + np.uint64(1))
    less_one = unit >= own_plain
    at = segment[less_one]
    signatures = np.concatenate([(total + place)[signed], total[at] - value[less_one] + place[at]])
    return (
        mix(signatures).view(np.int64),
        np.concatenate([sets[signed], owner[less_one]]),
        np.concatenate([can_spare[signed], np.full(len(at), -1)]),
    )


def similar_sets(sets: list[np.ndarray], n: int, limit: Similarity) -> np.ndarray:
    """Smallest position in each set's group, comparing each of the first ``n`` with all.

    Pairs that are already in one group are not compared again.
    """
    sizes = np.array([len(s) for s in sets])
    label = np.arange(len(sets))
    most = limit.most_differences(2 * int(sizes.max()))
    bits = 1 << max(9, (4 * most).bit_length())
    parity = np.zeros((len(sets), bits // 64), dtype=np.uint64)
    for row, own in zip(parity, sets):
        row[:] = _parities(own, bits)
    for i in range(n):
        # Each difference flips one bit, so the bits that differ are no more than the shingles that do.
        rest = slice(i + 1, len(sets))
        flipped = np.bitwise_count(parity[rest] ^ parity[i]).sum(axis=1, dtype=np.int64)
        room = (sizes[rest] + sizes[i]) * (limit.whole - limit.part)
        near = np.flatnonzero((flipped * (limit.whole + limit.part) <= room) & (np.abs(sizes[rest] - sizes[i]) * (limit.whole + limit.part) <= room))
        for j in near + i + 1:
            if label[i] != label[j]:
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if limit.whole * both >= limit.part * (sizes[i] + sizes[j] - both):
                    join_labels(label, np.array([i]), np.array([j]))
    return label


def _parities(own: np.ndarray, bits: int) -> np.ndarray:
    """Whether an odd number of shingles falls on each of ``bits``; each difference of two sets flips one."""
    odd = np.bincount((own & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _digest(own: np.ndarray) -> int:
    """One number for a set; equal sets share it."""
    value = mix(np.array([int(own.sum(dtype=np.uint64)) + len(own) & 0xFFFFFFFFFFFFFFFF, np.bitwise_xor.reduce(mix(own))], dtype=np.uint64))
    return int((value[:1] + value[1:] * np.uint64(3)).view(np.int64)[0])


def likely_rows(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` without nearly all whose ``doc_id`` is not among ``wanted``, a table of one column.

    No wanted row is lost.  The others go where they are read, before a join moves
    them: hashes of the wanted ids are marked in bitmaps of bounded size, 64 bits an
    id, that every task gets.  Past a million ids there are fewer, and more rows stay.
    """
    bitmaps = min(_BITMAPS, 1 + wanted.count() * 64 // _BITMAP)

    def place(doc_id: str) -> tuple[Column, Column]:
        spot = F.pmod(F.xxhash64(doc_id), F.lit(bitmaps * _BITMAP))
        return F.floor(spot / _BITMAP), spot % _BITMAP

    bitmap, bit = place(wanted.columns[0])
    marks = wanted.groupBy(bitmap.alias("bitmap")).agg(F.bitmap_construct_agg(bit).alias("marks"))
    bitmap, bit = place("doc_id")
    byte = F.conv(F.hex(F.substring("marks", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.join(F.broadcast(marks), bitmap == F.col("bitmap")).where(F.getbit(byte, bit % 8) == 1).select(*rows.columns)


def similar_documents(
    docs: DataFrame,
    words: int = 5,
    limit: Similarity = Similarity(80, 100),
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` and ``component_id`` of every row.

    ``component_id`` is the smallest id reachable over similar pairs.  Texts
    with equal sets share ``set_id``; null, empty and blank texts have no
    shingles, a null ``set_id`` and link with nothing.  Fewer than ``words``
    words are one shingle.  Rows that repeat an id stay rows of their own.
    Sets and shingles are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (len(own), _digest(own) if len(own) else None, _parities(own, 1 << max(9, (_SKETCH * len(own)).bit_length())).view(np.int64))
                for own in shingle_sets(batch["text"], words)
            ]
            sizes, ids, parities = zip(*rows) if rows else ((), (), ())
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].astype("Int64"), "n_shingles": sizes, "set_id": pd.array(ids, dtype="Int64"),
                    "parities": list(parities),
                }
            )

    measured = staged(source.mapInPandas(measure, "doc_id long, n_shingles long, set_id long, parities array<long>"), "shingle-sets")
    known = measured.drop("parities")
    largest = known.agg(F.max("n_shingles")).first()[0] or 0
    plain = size_bands(limit, {}, largest)
    edges = [b.most for b in plain]
    index = F.size(F.filter(F.lit(edges) if edges else F.array(), lambda e: e < F.col("n_shingles")))
    counted = known.where("set_id is not null").groupBy(index.alias("band")).count().collect()
    bands = size_bands(limit, {r["band"]: r["count"] for r in counted}, largest)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Signatures by set; one that many sets of a part have is sent once, and they are tied here."""
        for batch in batches:
            for at in range(0, len(batch), 1000):
                sets = {_digest(own): own for own in shingle_sets(batch["text"].iloc[at : at + 1000], words) if len(own)}
                if not sets:
                    continue
                ids, own = np.fromiter(sets, dtype=np.int64), list(sets.values())
                sizes = np.array([len(s) for s in own])
                shingles, band = np.concatenate(own), _band_of(bands, sizes)
                found = [_sign(shingles, np.repeat(np.arange(len(own)), sizes), sizes, band, bands)]
                # A larger partner may lie in the next bands, whose segments then count.
                for up in range(1, len(bands)):
                    least = np.array([b.least for b in bands] + [largest + 1])[np.minimum(band + up, len(bands))]
                    reach = (least <= largest) & (least * limit.part <= sizes * limit.whole)
                    if not reach.any():
                        break
                    some = np.flatnonzero(reach)
                    part = np.concatenate([own[i] for i in some])
                    signature, who, spare = _sign(part, np.repeat(np.arange(len(some)), sizes[some]), sizes[some], band[some] + up, bands)
                    found.append((signature, some[who], spare))
                signature, who, spare = (np.concatenate(x) for x in zip(*found))
                order = np.argsort(signature, kind="stable")
                signature, who, spare = signature[order], ids[who[order]], spare[order]
                new = np.r_[True, signature[1:] != signature[:-1]]
                group = np.cumsum(new) - 1
                many = np.bincount(group)[group] > RARE
                first = who[np.flatnonzero(new)[group]]
                sent = new | ~many
                tied, times = np.unique(np.stack([who, first, spare], axis=1)[~sent & (who != first)], axis=0, return_counts=True)
                # Rows of one set in turn compress to little more than their signatures.
                yield pd.DataFrame(
                    {
                        "signature": np.concatenate([signature[sent], tied[:, 0]]),
                        "set_id": np.concatenate([who[sent], tied[:, 0]]),
                        "with": pd.array(np.r_[np.zeros(sent.sum(), dtype=np.int64), tied[:, 1]], dtype="Int64"),
                        "tied": np.r_[np.zeros(sent.sum(), dtype=bool), np.ones(len(tied), dtype=bool)],
                        "many": np.r_[many[sent], np.ones(len(tied), dtype=bool)],
                        "spare": np.concatenate([spare[sent], tied[:, 2]]),
                        "times": np.r_[np.ones(sent.sum(), dtype=np.int64), times],
                    }
                ).sort_values(["tied", "set_id", "spare"], kind="stable")

    signed = source.mapInPandas(sign, "signature long, set_id long, spare long, with long, tied boolean, many boolean, times long")
    alike = Window.partitionBy("tied", "signature")
    groups = signed.select(
        "*", F.count("*").over(alike).alias("n"), F.max("many").over(alike).alias("frequent")
    )
    groups = staged(groups.where("tied or n > 1"), "signature-groups")
    rare = ~F.col("frequent") & (F.col("n") <= RARE)
    frequent = groups.where(~rare)
    # A set that can spare all its frequent signatures of a band agrees with every similar one in a rare signature too.
    needed = frequent.where("spare >= 0").groupBy("set_id", "spare").agg(F.sum("times").alias("times")).where("times > spare & 4294967295")
    # Those that stand for other sets of their part stay.
    kept = frequent.where("spare < 0 or many and not tied").unionByName(
        frequent.where("spare >= 0 and (tied or not many)").join(needed.select("set_id", "spare"), ["set_id", "spare"], "left_semi")
    )
    to_least = kept.select(
        F.col("set_id").alias("a"), F.when(F.col("tied"), F.col("with")).otherwise(F.min("set_id").over(alike)).alias("b")
    )
    # At most a few sets in each of these groups.
    together = groups.where(rare).groupBy("signature").agg(F.collect_set("set_id").alias("sets"))
    pairs = together.select(F.explode("sets").alias("a"), "sets").select("a", F.explode("sets").alias("b")).where("a > b").distinct()
    sketches = measured.where("set_id is not null").groupBy("set_id").agg(F.first("n_shingles").alias("size"), F.first("parities").alias("parities"))
    for side in ("a", "b"):
        pairs = pairs.join(sketches.select(F.col("set_id").alias(side), F.struct("size", "parities").alias(f"of_{side}")), side)
    xor = lambda x, y: F.zip_with(x, y, lambda i, j: i.bitwiseXOR(j))
    mine, other = F.col("of_a.parities"), F.col("of_b.parities")
    # The halves of longer parities make up those of half as many bits.
    halved = lambda x: xor(F.slice(x, 1, (F.size(x) / 2).cast("int")), F.slice(x, (F.size(x) / 2).cast("int") + 1, (F.size(x) / 2).cast("int")))
    apart = (
        F.when(F.size(mine) == F.size(other), xor(mine, other))
        .when(F.size(mine) == 2 * F.size(other), xor(halved(mine), other))
        .when(2 * F.size(mine) == F.size(other), xor(mine, halved(other)))
        .otherwise(F.array().cast("array<long>"))
    )
    flipped = F.greatest(F.aggregate(apart, F.lit(0), lambda n, x: n + F.bit_count(x)), F.abs(F.col("of_a.size") - F.col("of_b.size")))
    # Each difference flips one bit at most, so no similar pair flips more than it may differ in shingles.
    possible = flipped * (limit.whole + limit.part) <= (F.col("of_a.size") + F.col("of_b.size")) * (limit.whole - limit.part)
    ties = to_least.where("a <> b").union(pairs.where(possible).select("a", "b"))
    families = staged(connected_components(ties), "families")

    # One row's text stands for each set of a family.
    chosen = staged(
        known.join(families, F.col("set_id") == F.col("node"))
        .groupBy("set_id", F.col("component").alias("family"))
        .agg(F.min("doc_id").alias("chosen"), F.max("n_shingles").alias("shingles")),
        "chosen-texts",
    )
    # Every set goes to half of its family's tiles, so the fewer there are, the less is sent.
    tiles = chosen.groupBy("family").agg(F.ceil(F.sum("shingles") / tile_shingles).cast("int").alias("tiles"))
    likely = likely_rows(source, chosen.select("chosen"))
    texts = likely.join(chosen.join(tiles, "family"), F.col("doc_id").eqNullSafe(F.col("chosen"))).select(
        "text", "set_id", "family", "tiles"
    )

    # Tile t meets t, t+1, ... up to half way round, so each pair of tiles meets once.  Texts travel, as
    # they take less room than their shingles.
    own = F.pmod(F.xxhash64("set_id"), F.col("tiles")).cast("int")
    half = F.floor(F.col("tiles") / 2).cast("int")
    meets = F.explode(
        F.concat(
            F.transform(F.sequence(F.lit(0), half), lambda s: F.struct(own.alias("tile"), s.alias("step"), F.lit(True).alias("left"))),
            F.transform(
                F.filter(F.sequence(F.lit(0), half), lambda s: s > 0),
                lambda s: F.struct(F.pmod(own - s, F.col("tiles")).alias("tile"), s.alias("step"), F.lit(False).alias("left")),
            ),
        )
    )
    dealt = (
        texts.select("set_id", "family", "text", meets.alias("meets"))
        .select("family", "meets.*", "set_id", "text")
        .repartition("family", "tile", "step")
        .sortWithinPartitions("family", "tile", "step", F.desc("left"), "set_id")
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def groups(ids: list[int], left: list[bool], own: list[str], step: int) -> pd.DataFrame:
            # A set comes twice where its id repeats, and another text under the same id is not the one that was chosen.
            sets = {(not on_left, i): s for i, on_left, s in zip(ids, left, shingle_sets(own, words)) if len(s) and _digest(s) == i}
            n = sum(not right for right, _ in sets)
            if n == 0 or len(sets) < 2 or step > 0 and n == len(sets):
                return pd.DataFrame({"a": [], "b": []})
            ids = np.array([i for _, i in sets])
            label = similar_sets(list(sets.values()), n, limit)
            linked = label != np.arange(len(label))
            return pd.DataFrame({"a": ids[linked], "b": ids[label[linked]]})

        now, ids, left, own = None, [], [], []
        for batch in batches:
            for family, tile, step, is_left, i, text in batch.itertuples(index=False):
                if (family, tile, step) != now:
                    if ids:
                        yield groups(ids, left, own, now[2])
                    now, ids, left, own = (family, tile, step), [], [], []
                ids.append(i)
                left.append(is_left)
                own.append(text)
        if ids:
            yield groups(ids, left, own, now[2])

    linked = connected_components(dealt.mapInPandas(compare, "a long, b long"))
    # What the last joins meet is written out first, so that Spark can split the rows of a large group.
    linked = staged(linked, "linked-sets")
    grouped = staged(known.join(linked, F.col("set_id") == F.col("node"), "left").withColumn("group", F.coalesce("component", "set_id")), "grouped-sets")
    named = staged(
        grouped.where("group is not null").groupBy(F.col("group").alias("of")).agg(F.min("doc_id").alias("component_id")), "named-groups"
    )
    return grouped.join(named, F.col("group") == F.col("of"), "left").select(
        "doc_id", "n_shingles", "set_id", F.when(F.col("of").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, words: int = 5, limit: Similarity = Similarity(80, 100)) -> DataFrame:
    """``docs`` with one document of each group of similar ones, the one with the smallest id.

    Keeps the columns.  Documents without words stay, as they are similar to
    none, and so do rows that repeat a kept id.
    """
    found = similar_documents(docs, words, limit)
    other = unused_name(docs, "other")
    others = found.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias(other)).distinct()
    return docs.join(others, F.col("doc_id") == F.col(other), "left_anti")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return similar_documents(docs, 3, Similarity(90, 100)).select("doc_id", "n_shingles", "component_id")
