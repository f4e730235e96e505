"""How far the sources of each language differ in the words they use.

Texts are counted once, into occurrences per language, source and term. Terms that
enough documents of a language use are kept and numbered; each source then has its
counts as arrays sorted by term number, in blocks of a bounded number of terms.
For every unordered pair of sources, the two arrays of a block meet in one task,
which walks the longer one in growing leaps to find the terms of the shorter one.
Terms that only one or neither source uses are priced without being listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskmetrics.llm.tables import stored
from deskmetrics.llm.word_codes import coded_words
from deskmetrics.llm.words import slices

LEAST_DOCUMENTS = 30
TOP_TERMS = 50
# A term's share is counted in parts of this whole, as if it had been seen
# SMOOTHING more times in every source.
WHOLE = 1_000_000_000
SMOOTHING = 5
BLOCK_TERMS = 1 << 16

_SLICE_BYTES = 1 << 22
_HELD_ROWS = 1 << 20
_COUNT_KEYS = ["lang", "source", "term"]

# Letters A to Z in either case and all bytes of characters beyond ASCII.
IN_TERM = np.zeros(256, bool)
IN_TERM[ord("A") : ord("Z") + 1] = IN_TERM[ord("a") : ord("z") + 1] = IN_TERM[0x80:] = True


def _summed(tables: list[pa.Table]) -> pa.Table:
    found = pa.concat_tables(tables).group_by(_COUNT_KEYS, use_threads=False)
    return found.aggregate([("n", "sum"), ("docs", "sum")]).rename_columns([*_COUNT_KEYS, "n", "docs"])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents per language, source and term, added up as far
    as ``_HELD_ROWS`` rows go."""
    held: list[pa.Table] = []
    for batch in batches:
        langs, sources = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
        group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
        for piece in slices(batch.column("text"), lower=True, size=_SLICE_BYTES):
            words = coded_words(piece, IN_TERM[piece.data])
            names = max(1, len(words.names))
            text = np.repeat(np.arange(piece.last - piece.first), np.diff(words.bounds))
            in_text, n = np.unique(text * names + words.codes, return_counts=True)
            key = group[piece.first : piece.last][in_text // names] * names + in_text % names
            order = np.argsort(key, kind="stable")
            key, n = key[order], n[order]
            first = np.flatnonzero(np.diff(key, prepend=-1))
            owner = key[first] // names
            held.append(
                pa.table(
                    {
                        "lang": langs.dictionary.take(pa.array(owner // len(sources.dictionary))),
                        "source": sources.dictionary.take(pa.array(owner % len(sources.dictionary))),
                        "term": words.names.take(pa.array(key[first] % names)).cast(pa.string()),
                        "n": np.add.reduceat(n, first) if len(first) else n,
                        "docs": np.diff(first, append=len(key)),
                    }
                )
            )
        held = [_summed(held)] if held else []
        if held and len(held[0]) > _HELD_ROWS:
            yield from held.pop().to_batches()
    for table in held:
        yield from table.to_batches()


def _share(n: str, total: str, terms: str) -> Column:
    """A term's smoothed share of a source's or language's words, exactly; NULL
    without words and terms."""
    seen = f"CAST({n} + {SMOOTHING} AS DECIMAL(20, 0)) * {WHOLE}"
    return F.expr(f"1 + {seen} DIV CAST(NULLIF({total} + {SMOOTHING} * {terms}, 0) AS DECIMAL(20, 0))")


def _shares(n: np.ndarray | int, total: int, terms: int) -> np.ndarray:
    """As ``_share``, by long division in steps of three digits, which keeps every
    step below 2 ** 63."""
    rest, base = np.asarray(n, np.int64) + SMOOTHING, total + SMOOTHING * terms
    share = np.zeros_like(rest)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, base)
        share = share * 1000 + digits
    return share + 1


def gallop(short: np.ndarray, long: np.ndarray, chunk: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """Where the values that two sorted arrays share stand in each of them.

    For each few values of the short array, the end of the part of the long one
    that can hold them is found in leaps that double; only that part is searched.
    """
    places, low = [], 0
    for first in range(0, len(short), chunk):
        wanted = short[first : first + chunk]
        high, leap = low, chunk
        while high < len(long) and long[high] <= wanted[-1]:
            high, leap = high + leap, leap * 2
        places.append(low + np.searchsorted(long[low:high], wanted))
        low = int(places[-1][-1])
    place = np.concatenate(places) if places else np.zeros(0, np.int64)
    there = place < len(long)
    there[there] = long[place[there]] == short[there]
    return np.flatnonzero(there), place[there]


def merged_distance(a: tuple, b: tuple, terms: int) -> tuple[int, int]:
    """Sum of the differences in share over the terms that either side uses, and
    the number of those terms. A side is its sorted term numbers, its counts of
    them and its total count; ``terms`` is the number of kept terms."""
    (ids_a, n_a, total_a), (ids_b, n_b, total_b) = a, b
    if len(ids_a) > len(ids_b):
        return merged_distance(b, a, terms)
    in_a, in_b = gallop(ids_a, ids_b)
    share_a, share_b = _shares(n_a, total_a, terms), _shares(n_b, total_b, terms)
    none_a, none_b = _shares(0, total_a, terms), _shares(0, total_b, terms)
    both = np.abs(share_a[in_a] - share_b[in_b]).sum()
    only_a = np.abs(np.delete(share_a, in_a) - none_b).sum()
    only_b = np.abs(np.delete(share_b, in_b) - none_a).sum()
    return int(both + only_a + only_b), len(ids_a) + len(ids_b) - len(in_a)


def _merge_pair(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
    one = left if len(left) else right
    terms = one["terms"][0].as_py()
    totals = [one["total"][0].as_py(), one["partner_total"][0].as_py()]
    if not len(left):
        totals.reverse()

    def side(table: pa.Table, total: int) -> tuple:
        arrays = (table[c].combine_chunks().flatten().to_numpy() for c in ("ids", "counts"))
        return (*arrays, total)

    value, used = merged_distance(side(left, totals[0]), side(right, totals[1]), terms)
    lang, a, b, _ = (k.as_py() for k in key)
    return pa.table({"lang": [lang], "a": [a], "b": [b], "value": [value], "used": [used]})


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Per ``lang`` and ``source``, ranked by ``value``: as ``part`` ``pair`` every
    other source of the language and how far their words differ, and as ``part``
    ``term`` the words that the source uses more than the language as a whole.

    ``docs`` has ``text``, ``lang`` and ``source``; NULL counts as empty in all
    three and other columns are ignored. Terms are runs of letters (A to Z and all
    characters beyond ASCII), A to Z in lower case; those in at least
    ``least_documents`` documents of a language are kept. A difference is the sum,
    over the language's kept terms, of the absolute differences of the two shares,
    in billionths. Ties rank by ``item``. Sources without any kept term take part;
    without kept terms in the language all differences are 0. Repeated rows count
    each, and an empty table gives an empty one.

    The result has a row per ordered pair of sources, so the work grows with the
    square of the sources of a language, spread over a task per pair and block.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = (
        docs.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
        .repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    )
    kept = stored(
        counts.groupBy("lang", "term")
        .agg(
            F.sum("docs").alias("docs"),
            F.sum("n").alias("lang_n"),
            F.collect_list(F.struct("source", "n")).alias("by_source"),
        )
        .where(F.col("docs") >= least_documents),
        "kept-terms",
    )
    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    blocks = ceil((languages.agg(F.max("terms")).first()[0] or 1) / BLOCK_TERMS)
    in_block = Window.partitionBy("lang", "block").orderBy("term")
    uses = stored(
        kept.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int"))
        .withColumn("id", F.row_number().over(in_block))
        .select("lang", "block", "id", "term", "lang_n", F.explode("by_source").alias("use"))
        .select("lang", "use.source", "block", "id", "term", "lang_n", "use.n"),
        "term-uses",
    )
    groups = stored(
        docs.select("lang", "source")
        .distinct()
        .join(uses.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(languages, "lang", "left")
        .na.fill(0, ["total", "terms", "lang_total"]),
        "sources",
    )
    return _ranked(_pairs(uses, groups), "pair").unionByName(_ranked(_typical_terms(uses, groups), "term", top_terms))


def _ranked(found: DataFrame, part: str, most: int | None = None) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = found.withColumn("rank", F.row_number().over(order))
    if most is not None:
        ranked = ranked.where(F.col("rank") <= most)
    return ranked.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")


def _typical_terms(uses: DataFrame, groups: DataFrame) -> DataFrame:
    value = _share("n", "total", "terms") - _share("lang_n", "lang_total", "terms")
    return (
        uses.join(groups, ["lang", "source"])
        .select("lang", "source", F.col("term").alias("item"), value.alias("value"))
        .where(F.col("value") > 0)
    )


def _pairs(uses: DataFrame, groups: DataFrame) -> DataFrame:
    partners = groups.groupBy("lang").agg(F.collect_list(F.struct("source", "total")).alias("partners"))
    each = (
        groups.join(partners, "lang")
        .withColumn("partner", F.explode("partners"))
        .where(F.col("source") != F.col("partner.source"))
        .select(
            "lang",
            "source",
            "total",
            "terms",
            F.col("partner.total").alias("partner_total"),
            F.least("source", "partner.source").alias("a"),
            F.greatest("source", "partner.source").alias("b"),
        )
    )
    arrays = (
        uses.groupBy("lang", "source", "block")
        .agg(F.array_sort(F.collect_list(F.struct("id", "n"))).alias("uses"))
        .select("lang", "source", "block", F.col("uses.id").alias("ids"), F.col("uses.n").alias("counts"))
    )
    sides = arrays.join(each, ["lang", "source"])
    keys = ["lang", "a", "b", "block"]
    left = sides.where(F.col("source") == F.col("a"))
    right = sides.where(F.col("source") == F.col("b")).toDF(*sides.columns)
    merged = (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(_merge_pair, "lang string, a string, b string, value long, used long")
        .groupBy("lang", "a", "b")
        .agg(F.sum("value").alias("value"), F.sum("used").alias("used"))
    )
    # Terms that neither source uses differ by the same amount each.
    unused = F.abs(_share("0", "total", "terms") - _share("0", "partner_total", "terms"))
    value = F.coalesce("value", F.lit(0)) + (F.col("terms") - F.coalesce("used", F.lit(0))) * unused
    return each.join(merged, ["lang", "a", "b"], "left").select(
        "lang",
        "source",
        F.when(F.col("source") == F.col("a"), F.col("b")).otherwise(F.col("a")).alias("item"),
        F.when(F.col("terms") > 0, value).otherwise(0).alias("value"),
    )
