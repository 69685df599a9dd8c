"""Groups documents whose sets of word n-grams are alike, by Jaccard similarity.

The n-gram hashes, in ascending order, are the global order. It is cut into fragments, and
the work is done fragment by fragment:

* Candidates. Two sets within the threshold differ in at most ``d`` n-grams, so of more
  than ``d`` fragments at least one is equal in both. A set's fragments are hashed, and
  sets meet where such a hash is equal. The number of fragments follows the set's size;
  of long texts the first 40 are used, as n-gram hashes fall into fragments at random:
  every one of them then differs with a probability below 1e-9.
* Sketches. One bit is kept of the least n-gram in each of 512 fragments. Sets within the
  threshold differ in few of these bits (in more than allowed with a probability below
  1e-12), so most pairs that only share a passage are left out here, at 64 bytes a set.
* Exact check. The overlap of two sets is counted in each of a few wide fragments
  separately and summed per pair.

Equal sets are one node throughout, so copies cost nothing. Within a fragment hash, sets
are first compared with two members only, of which one is the set that meets the most others:
in a family of edited copies that is the text they were made from, or a copy close to it. What
is linked by that needs no further pairs, and only sets of different groups are then compared
with each other. Where very many groups share a fragment hash, as do copies with too many
edits each, their sets meet by their rarest n-grams instead: sets within the threshold have so
many n-grams in common that one of these is among the first in both, rarest first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from kestrel.llm.frames import field_type, slices, texts, written
from kestrel.llm.words import lower_words, mixed, shingles
from kestrel.operators.components import connected_components

MOST_FRAGMENTS = 40
MARKED_BITS = 1 << 25
WIDE_FRAGMENTS = 4
SKETCH_BITS = 512
CROWD = 32  # groups under one fragment hash, beyond which sets meet by their rarest n-grams
COUNTERS = 1 << 20
_STEP = 1.5  # ratio of the sizes at the two ends of a size class


def _fragments(grams: np.ndarray, size_class: int, percent: int) -> np.ndarray:
    """Hashes of the fragments of a sorted set, as cut for sets of ``size_class``."""
    largest = math.floor(_STEP ** (size_class + 1))
    differ = 2 * largest * (100 - percent) // (100 + percent)
    if not differ:
        return grams[:0]  # only equal sets can be alike
    count = differ + 2 + max(min(differ, 8), differ // 6)
    at = ((grams >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
    numbers, starts = np.unique(at, return_index=True)
    sums = np.add.reduceat(mixed(grams), starts)
    if len(numbers) <= differ:  # so few are filled that the equal ones may be empty
        every = np.zeros(count, np.uint64)
        every[numbers.astype(np.int64)] = sums
        numbers, sums = np.arange(count, dtype=np.uint64), every
    used = numbers < MOST_FRAGMENTS
    return mixed(sums[used] + mixed(numbers[used] + np.uint64(size_class << 32)))


def set_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """The fragment hashes by which a set meets all sets that may be alike."""
    def size_class(size: float) -> int:
        return int(math.log(size) / math.log(_STEP) + 1e-9)

    # Larger partners, up to 100 / percent times this size, may be in the classes above.
    classes = range(size_class(len(grams)), size_class(len(grams) * 100 / percent) + 1)
    return np.concatenate([_fragments(grams, each, percent) for each in classes])


def sketch(grams: np.ndarray) -> np.ndarray:
    """One bit of the least n-gram in each of ``SKETCH_BITS`` fragments, as 64-bit integers."""
    numbers, starts = np.unique(grams // np.uint64((1 << 64) // SKETCH_BITS), return_index=True)
    bits = np.zeros(SKETCH_BITS, np.uint8)
    bits[numbers.astype(np.int64)] = grams[starts] & np.uint64(1)
    return np.packbits(bits).view(np.int64)


def most_bits_apart(percent: int) -> int:
    """How many sketch bits differ at most between sets that are alike, but for one case in 1e12.

    Each bit differs with a probability of at most half of ``1 - percent / 100``; the limit is
    Chernoff's bound for so many bits.
    """
    chance = (100 - percent) / 200
    if not chance:
        return 0
    for bits in range(math.ceil(chance * SKETCH_BITS) + 1, SKETCH_BITS):
        share = bits / SKETCH_BITS
        apart = share * math.log(share / chance) + (1 - share) * math.log((1 - share) / (1 - chance))
        if apart * SKETCH_BITS > 12 * math.log(10):
            return bits
    return SKETCH_BITS


def _may_be_alike(left: str, right: str, percent: int) -> Column:
    """Whether two sets, given as ``struct<n, bits>``, are within the threshold by their sizes and sketches.

    No more bits differ than n-grams, which sets few bits apart for small sets.
    """
    a, b = F.col(left), F.col(right)
    apart = F.aggregate(
        F.zip_with(a.bits, b.bits, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, bits: total + bits
    )
    sizes = F.least(a.n, b.n) * 100 >= F.greatest(a.n, b.n) * percent
    return sizes & (apart <= most_bits_apart(percent)) & (apart * (100 + percent) <= (a.n + b.n) * (100 - percent))


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _sets(df: DataFrame, words: int, percent: int) -> DataFrame:
    """(id, n, set, sketch, keys): the size of each text's n-gram set, its hash, sketch and fragment hashes."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, held in slices(batches):
            sizes, sets, sketches, keys = [], [], [], []
            for text in held:
                grams = shingles(lower_words(text), words)
                sizes.append(len(grams))
                sets.append(int(_signed(np.array([mixed(grams).sum() + np.uint64(len(grams))]))[0]))
                sketches.append(sketch(grams))
                keys.append(_signed(set_keys(grams, percent)) if len(grams) else np.zeros(0, np.int64))
            lists = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()), pa.array(sketches, lists), pa.array(keys, lists)],
                names=["id", "n", "set", "sketch", "keys"],
            )

    return df.mapInArrow(
        read, f"id {field_type(df, 'id')}, n bigint, set bigint, sketch array<bigint>, keys array<bigint>"
    )


def _wide_fragments(df: DataFrame, words: int) -> DataFrame:
    """(set, n, fragment, grams): each text's n-gram hashes in a few rows by hash range."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, held in slices(batches):
            rows: list[list] = [[], [], [], []]
            for text in held:
                grams = shingles(lower_words(text), words)
                name = int(_signed(np.array([mixed(grams).sum() + np.uint64(len(grams))]))[0])
                cuts = np.searchsorted(grams >> np.uint64(32), [(k << 32) // WIDE_FRAGMENTS for k in range(1, WIDE_FRAGMENTS)])
                for k, part in enumerate(np.split(_signed(grams), cuts)):
                    for column, value in zip(rows, (name, len(grams), k, part), strict=True):
                        column.append(value)
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(rows, kinds, strict=True)], names=["set", "n", "fragment", "grams"]
            )

    return df.mapInArrow(read, "set bigint, n bigint, fragment int, grams array<bigint>")


def _possibly_in(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``df`` whose id may be in the one-column ``ids``: all that are, and few others.

    The ids are marked in a bitmap of ``MARKED_BITS`` bits, whose size is that of the broadcast. So
    no text is shuffled to find the wanted ones.
    """
    spot = F.pmod(F.xxhash64(F.col("id")), F.lit(MARKED_BITS)) + 1
    marks = ids.toDF("id").select(spot.alias("spot")).groupBy(F.bitmap_bucket_number("spot").alias("bucket"))
    bitmaps = marks.agg(F.bitmap_construct_agg(F.bitmap_bit_position("spot")).alias("bits"))
    at = F.bitmap_bit_position(spot)
    byte = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = df.join(F.broadcast(bitmaps), F.bitmap_bucket_number(spot) == F.col("bucket"))
    return marked.filter(F.getbit(byte, (at % 8).cast("int")) == 1).select(*df.columns)


def _fragments_of(wanted: DataFrame, sets: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """The wide fragments of the sets in the one-column ``wanted``, read again from one text each."""
    readable = _possibly_in(docs, sets.join(wanted.distinct(), "set").select("first"))
    return written(_wide_fragments(readable, words).dropDuplicates(["set", "fragment"]), "ngram_fragments")


def _alike(pairs: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of sets whose similarity is at least ``percent``, by summed partial overlaps."""
    left = parts.select(F.col("set").alias("a"), F.col("n").alias("n_a"), "fragment", F.col("grams").alias("grams_a"))
    right = parts.select(F.col("set").alias("b"), F.col("n").alias("n_b"), "fragment", F.col("grams").alias("grams_b"))
    overlap = F.sum(F.size(F.array_intersect("grams_a", "grams_b")))
    return (
        pairs.join(left, "a")
        .join(right, ["b", "fragment"])
        .groupBy("a", "b")
        .agg(overlap.alias("both"), F.first("n_a").alias("n_a"), F.first("n_b").alias("n_b"))
        .filter(100 * F.col("both") >= percent * (F.col("n_a") + F.col("n_b") - F.col("both")))
        .select("a", "b")
    )


def _with_hubs(members: DataFrame) -> DataFrame:
    """``members`` with the ``hub`` of each key: its set that meets the most others over all keys."""
    sizes = members.groupBy("key").agg(F.count("*").alias("size"))
    met = members.join(sizes, "key").groupBy("set").agg(F.sum("size").alias("met"))
    hubs = members.join(met, "set").groupBy("key").agg(F.max(F.struct("met", "set"))["set"].alias("hub"))
    return members.join(hubs, "key")


def _near_members(members: DataFrame, end: str, sketches: DataFrame, percent: int) -> DataFrame:
    """For each set, the pair with the ``end`` member that it meets under most hashes and may be like."""
    met = members.filter(F.col("set") != F.col(end)).groupBy("set", F.col(end).alias("other")).count()
    near = met.join(sketches, "set").join(sketches.toDF("other", "other_sketch"), "other")
    near = near.filter(_may_be_alike("sketch", "other_sketch", percent))
    best = near.groupBy("set").agg(F.max(F.struct("count", "other")).alias("best"))
    return best.select(F.least("set", "best.other").alias("a"), F.greatest("set", "best.other").alias("b"))


def _holders(parts: DataFrame) -> np.ndarray:
    """About how many sets hold an n-gram, by its last bits: never too few, and equal for all who ask."""
    spots = parts.select(F.explode("grams").alias("gram")).groupBy(F.col("gram").bitwiseAND(COUNTERS - 1).alias("spot"))
    found = spots.agg(F.count(F.lit(1)).alias("count")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[found["spot"].to_numpy()] = found["count"].to_numpy()
    return counts


def _rarest_grams(parts: DataFrame, percent: int) -> DataFrame:
    """(key, set, reach): the n-grams by which sets meet all that are alike, from their wide fragments.

    All n-grams are ordered by about how many sets hold them. If two sets are alike, the first
    n-gram that they share has at least the least possible overlap behind it in both, itself
    included. So each set needs only its first n-grams, and ``reach`` says for how large a partner
    there is still enough behind one: ``percent`` times the partner's size at most. This holds in
    any order that all sets share, so ``COUNTERS`` counters are enough to make it.
    """
    counters = parts.sparkSession.sparkContext.broadcast(_holders(parts))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[list] = [[], [], []]
            for name, grams in zip(batch["set"].to_pylist(), batch["grams"]):
                held = grams.values.to_numpy(zero_copy_only=False)
                holders, n = counters.value[held & (COUNTERS - 1)], len(held)
                first = np.lexsort((held, holders))[: n - -(-n * percent // 100) + 1]
                before = np.flatnonzero(holders[first] > 1)
                rows[0].append(held[first[before]])
                rows[1].append(np.full(len(before), name))
                rows[2].append(100 * n - (100 + percent) * before)
            columns = [pa.array(np.concatenate(column) if column else [], pa.int64()) for column in rows]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "set", "reach"])

    whole = parts.groupBy("set").agg(F.flatten(F.collect_list("grams")).alias("grams"))
    return written(whole.mapInArrow(read, "key bigint, set bigint, reach bigint"), "ngram_rarest")


def _placed(members: DataFrame, groups: DataFrame, sketches: DataFrame) -> DataFrame:
    """``members`` (key, set, reach) with ``group`` and ``sketch``, for keys that several groups share."""
    placed = members.join(groups, "set", "left").withColumn("group", F.coalesce("group", "set"))
    shared = placed.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high")
    return written(placed.join(shared.select("key"), "key", "left_semi").join(sketches, "set"), "ngram_members")


def _across_groups(placed: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that share a key, lie in different groups and may be alike."""
    met = placed.groupBy("key", "group").agg(F.max("reach").alias("reach"), F.min("sketch.n").alias("n"))
    other = met.select("key", *[F.col(c).alias(f"other_{c}") for c in ("group", "reach", "n")])

    def in_reach(reach: str, n: str) -> Column:
        return F.col(reach) >= percent * F.col(n)

    sides = met.join(other, "key").filter(
        (F.col("group") < F.col("other_group")) & in_reach("reach", "other_n") & in_reach("other_reach", "n")
    )
    left, right = (
        placed.select("key", F.col("group").alias(group), *[F.col(c).alias(f"{c}_{end}") for c in ("set", "reach", "sketch")])
        for group, end in (("group", "x"), ("other_group", "y"))
    )
    return (
        sides.select("key", "group", "other_group")
        .join(left, ["key", "group"])
        .join(right, ["key", "other_group"])
        .filter(in_reach("reach_x", "sketch_y.n") & in_reach("reach_y", "sketch_x.n"))
        .filter(_may_be_alike("sketch_x", "sketch_y", percent))
        .select(F.least("set_x", "set_y").alias("a"), F.greatest("set_x", "set_y").alias("b"))
        .distinct()
    )


def similar_documents(
    df: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id column, ``n_shingles`` and ``component_id``.

    A document's set holds its distinct runs of ``words`` words, lower-cased in A-Z; a text
    with fewer words is one run. Documents link when 100 times the size of the intersection
    is at least ``percent`` times that of the union; ``component_id`` is the smallest id
    reachable by links. Null, empty and blank texts have no set and link with nothing.
    """
    docs = texts(df, id_col, text_col)
    read = written(_sets(docs, words, percent), "ngram_sets")
    sets = written(read.filter("n > 0").groupBy("set").agg(F.min("id").alias("first"), F.first(F.struct("n", F.col("sketch").alias("bits"))).alias("sketch")), "ngram_nodes")
    keyed = read.select("set", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("set").alias("low"), F.max("set").alias("high")).filter("low < high")
    members = written(keyed.join(shared, "key").distinct(), "ngram_members")

    def groups(links: DataFrame) -> DataFrame:
        return connected_components(links, "a", "b").toDF("set", "group")

    def alike(pairs: DataFrame) -> DataFrame:
        compared = pairs.select(F.explode(F.array("a", "b")).alias("set"))
        return written(_alike(pairs, _fragments_of(compared, sets, docs, words), percent), "ngram_links")

    sketches = sets.select("set", "sketch")
    hubbed = _with_hubs(members)
    near = [_near_members(hubbed, end, sketches, percent) for end in ("low", "hub")]
    pairs = written(near[0].union(near[1]).distinct(), "ngram_pairs")
    links = alike(pairs)
    found = groups(links)
    placed = _placed(members.join(sketches, "set").select("key", "set", (100 * F.col("sketch.n")).alias("reach")), found, sketches)
    crowds = placed.groupBy("key").agg(F.count_distinct("group").alias("groups")).filter(F.col("groups") > CROWD).select("key")
    crowded = placed.join(crowds, "key", "left_semi").select("set")
    rarest = _placed(_rarest_grams(_fragments_of(crowded, sets, docs, words), percent), found, sketches)
    across = _across_groups(placed.join(crowds, "key", "left_anti"), percent).union(_across_groups(rarest, percent)).distinct()
    links = links.union(alike(written(across.join(pairs, ["a", "b"], "left_anti"), "ngram_pairs")))
    firsts = [sets.select(F.col("set").alias(end), F.col("first").alias(f"first_{end}")) for end in ("a", "b")]
    linked = links.join(firsts[0], "a").join(firsts[1], "b").select("first_a", "first_b")
    found = connected_components(linked, "first_a", "first_b").toDF("first", "component")
    return (
        read.select("id", "n", "set")
        .join(sets.select("set", "first"), "set", "left")
        .join(found, "first", "left")
        .select(
            F.col("id").alias(id_col),
            F.col("n").alias("n_shingles"),
            F.coalesce("component", "first", "id").alias("component_id"),
        )
    )
