"""How far the sources of a language differ in their words.

Every (language, source) group gives each word of its language a smoothed share:
``1 + floor(UNIT * (count + 2) / (N + 2 V))``, with N the group's count of all kept
words and V their number. Two shares p and q differ by ``floor((p - q)^2 / (p + q))``.
Kept are the words in at least ``MIN_DOCS`` documents of the language. All
arithmetic is on whole numbers.

* ``term_rows``: the counts of every kept word, by source
* ``source_pairs``: for every two sources of a language, the sum of the differences
  over all kept words
* ``telling_terms``: the words that a source uses more than its language does

A word that a source lacks has the same share there as all others it lacks. The sum
for two sources therefore starts from that share for every word, and is corrected for
the words that one source has and, beyond that, for those that both have. The words
that both have come from a frequent-pattern tree: the row of a word is its sources
with their shares, in order; rows with equal beginnings share a path, and each node
meets each of its ancestors once, however many words lie below it. Rows are sorted
across the cluster, and each task builds the trees of bounded stretches of them.

Null texts, languages and sources count as ''. Document ids play no part.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medreg.llm.frames import cut
from medreg.operators.skew import salted_lookup

MIN_DOCS = 10
UNIT = 1_000_000_000
HELD_WORDS = 300_000  # distinct words that a task keeps before it passes its counts on
TREE_CELLS = 1 << 20  # items that a tree is built from at a time
_WORD = re.compile(rb"[a-z\x80-\xff]+")  # after ASCII letters are lower-cased


# --------------------------------------------------------------------------- counts
def _count_words(batches):
    groups = defaultdict(lambda: (Counter(), Counter()))

    def counted():
        for (lang, source), (times, docs) in groups.items():
            words = [*times, None]  # the last row tells of groups without a word
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(words)), pa.array([source] * len(words)), pa.array(words, pa.binary()).cast(pa.string()),
                 pa.array([*times.values(), 0], pa.int64()), pa.array([*map(docs.get, times), 0], pa.int64())],
                names=["lang", "source", "term", "n", "docs"])

    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            words = _WORD.findall(text.encode().lower())
            times, docs = groups[lang, source]
            times.update(words)
            docs.update(set(words))
        if sum(len(times) for times, _ in groups.values()) > HELD_WORDS:
            yield from counted()
            groups.clear()
    yield from counted()


def _share(count: str | Column, total: str) -> Column:
    count = F.col(count) if isinstance(count, str) else count
    scaled = (count + 2).cast("decimal(20,0)") * F.lit(UNIT)  # beyond 64 bits in a large corpus
    return F.call_function("div", scaled, F.col(total).cast("decimal(20,0)")) + 1


def _difference(p: str | Column, q: str | Column) -> Column:
    p, q = (F.col(c) if isinstance(c, str) else c for c in (p, q))
    return F.call_function("div", (p - q) * (p - q), p + q)


def term_rows(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
              source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """``groups`` and ``terms``.

    ``groups``: ``lang``, ``source``, ``total`` (N + 2 V), ``kept`` (V) and ``absent``, the
    share of a word that the group lacks; null where nothing is kept. ``terms``: ``lang``,
    ``term``, ``source``, ``n`` above 0, its ``share``, and the word's ``lang_n``."""
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                          for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    # dealt by language and word, so that the three steps below need one shuffle; words that
    # are too rare, most of all words, go before anything is written
    counted = (texts.mapInArrow(_count_words, "lang string, source string, term string, n long, docs long")
               .repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    rows = cut(counted.groupBy("lang", "term")
               .agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"),
                    F.collect_list(F.struct("source", "n")).alias("counts"))
               .filter((F.col("docs") >= MIN_DOCS) | F.col("term").isNull()).select("lang", "term", "lang_n", F.inline("counts")))
    kept = rows.filter("term is not null")
    sizes = kept.groupBy("lang").agg(F.count_distinct("term").alias("kept"))
    groups = (rows.filter("term is null").select("lang", "source")
              .join(kept.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left")
              .join(sizes, "lang", "left").fillna(0, ["n", "kept"])
              .withColumn("total", F.expr("nullif(n + 2 * kept, 0)"))
              .select("lang", "source", "n", "kept", "total", _share(F.lit(0), "total").alias("absent")))
    groups = cut(groups)
    of_group = groups.select(F.struct("lang", "source").alias("group"), "total", "absent")
    terms = (salted_lookup(kept.withColumn("group", F.struct("lang", "source")), of_group, "group", spread_by="term")
             .select("lang", "term", "source", "n", "lang_n", _share("n", "total").alias("share"), "absent"))
    return groups, terms


# --------------------------------------------------------------------------- trees
def _int_difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def tree_corrections(lang: np.ndarray, sizes: np.ndarray, source: np.ndarray, share: np.ndarray, absent: np.ndarray,
                     times: np.ndarray) -> dict[tuple[int, int, int], int]:
    """Corrections by (language, earlier source, later source) from sorted rows. Row i has
    ``sizes[i]`` items, which follow those of the rows before it, and stands ``times[i]`` times."""
    width = int(sizes.max(initial=0))
    inside = np.arange(width) < sizes[:, None]

    def table(values: np.ndarray) -> np.ndarray:
        out = np.full(inside.shape, -1, np.int64)
        out[inside] = values
        return out

    source, share, absent = table(source), table(share), table(absent)
    lang, names = lang.astype(np.int64), int(source.max(initial=0)) + 1
    # a row opens a new node where it leaves the path of the row before it
    same = (source[1:] == source[:-1]) & (share[1:] == share[:-1]) & (lang[1:] == lang[:-1])[:, None]
    new = np.ones(inside.shape, bool)
    new[1:] = ~np.logical_and.accumulate(same, axis=1)
    found: dict[tuple[int, int, int], int] = defaultdict(int)
    for depth in range(1, width):
        node = np.flatnonzero(new[:, depth])
        weight = np.add.reduceat(times, node)
        node, weight = node[inside[node, depth]], weight[inside[node, depth]]
        p, p0 = share[node, depth], absent[node, depth]
        for above in range(depth):
            q, q0 = share[node, above], absent[node, above]
            value = weight * (_int_difference(p, q) - _int_difference(p, q0) - _int_difference(p0, q) + _int_difference(p0, q0))
            keys, first, at = np.unique((lang[node] * names + source[node, above]) * names + source[node, depth],
                                        return_index=True, return_inverse=True)
            sums = np.zeros(len(keys), np.int64)
            np.add.at(sums, at, value)
            for row, total in zip(node[first].tolist(), sums.tolist(), strict=True):
                found[int(lang[row]), int(source[row, above]), int(source[row, depth])] += total
    return found


def _grow_trees(batches):
    for batch in batches:
        lang, items = batch.column("lang").dictionary_encode(), batch.column("items")
        sizes = np.diff(items.offsets.to_numpy())
        flat = items.flatten()
        source = flat.field("source").dictionary_encode()
        columns = [source.indices.to_numpy(), *(flat.field(c).to_numpy() for c in ("share", "absent"))]
        times, first, row = batch.column("times").to_numpy(), np.concatenate([[0], np.cumsum(sizes)]), 0
        found: dict[tuple[int, int, int], int] = defaultdict(int)
        while row < len(sizes):
            widest = np.maximum.accumulate(sizes[row:]) * np.arange(1, len(sizes) - row + 1)
            end = row + max(1, int(np.searchsorted(widest, TREE_CELLS, "right")))
            part = tree_corrections(lang.indices.to_numpy()[row:end], sizes[row:end],
                                    *(c[first[row]:first[end]] for c in columns), times[row:end])
            for key, value in part.items():
                found[key] += value
            row = end
        langs, sources = lang.dictionary.to_pylist(), source.dictionary.to_pylist()
        yield pa.RecordBatch.from_pylist(
            [{"lang": langs[k], "source": sources[a], "item": sources[b], "value": v} for (k, a, b), v in found.items()],
            pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())]))


# --------------------------------------------------------------------------- results
def _both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.unionByName(pairs.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))


def source_pairs(groups: DataFrame, terms: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source of the language) and ``value``, the sum
    of the differences of their shares over all kept words."""
    others = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("item_absent"))
    pairs = salted_lookup(groups, others, "lang", spread_by="source").filter("source != item")
    floor = pairs.select("lang", "source", "item", F.coalesce(
        F.col("kept") * _difference("absent", "item_absent"), F.lit(0).cast("long")).alias("value"))
    # words of one source against the share of words that the other lacks
    levels = terms.groupBy("lang", "source", "share", "absent").agg(F.count(F.lit(1)).alias("times"))
    single = (salted_lookup(levels, others, "lang", spread_by="share").filter("source != item")
              .groupBy("lang", "source", "item")
              .agg(F.sum(F.col("times") * (_difference("share", "item_absent") - _difference("absent", "item_absent"))).alias("value")))
    rows = (terms.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("source", "share", "absent"))).alias("items"))
            .groupBy("lang", "items").agg(F.count(F.lit(1)).alias("times")))
    both = (rows.filter(F.size("items") > 1).repartitionByRange("lang", "items").sortWithinPartitions("lang", "items")
            .mapInArrow(_grow_trees, "lang string, source string, item string, value long"))
    return (floor.unionByName(_both_ways(single)).unionByName(_both_ways(both))
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def telling_terms(groups: DataFrame, terms: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (a word) and ``value`` for words whose share in the source exceeds that in its language."""
    whole = groups.groupBy("lang").agg((F.sum("n") + 2 * F.max("kept")).alias("lang_total"))
    return (salted_lookup(terms, whole, "lang", spread_by="term")
            .withColumn("lang_share", _share("lang_n", "lang_total")).filter("share > lang_share")
            .select("lang", "source", F.col("term").alias("item"), _difference("share", "lang_share").alias("value")))


def audit_sources(docs: DataFrame, top: int = 10, **columns: str) -> DataFrame:
    """Both results in one frame: ``part`` is ``pair`` or ``term``, ``rank`` orders the items of
    a group by value, then by name. Of the words, the first ``top`` of each group are returned."""
    groups, terms = term_rows(docs, **columns)
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = source_pairs(groups, terms).withColumn("rank", F.row_number().over(order))
    words = telling_terms(groups, terms).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return (pairs.withColumn("part", F.lit("pair")).unionByName(words.withColumn("part", F.lit("term")))
            .select("lang", "source", "part", "item", "value", "rank"))
