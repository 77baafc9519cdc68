"""How differently the sources of a language use its words.

Terms are runs of letters (ASCII letters in lower case, and all characters beyond ASCII).  A
language keeps the terms that enough of its documents hold.  A term's share in a group of
documents is its count there among those of all kept terms, smoothed, in parts of 10**9; the
arithmetic is in whole numbers throughout.  Two sources differ by the sum of the differences of
their shares.

Equal texts of a language are collapsed first: each is cut into terms once, and its counts are
multiplied by the number of its copies in each source.

Most terms are missing from most sources, and a missing term has the same least share
throughout a source.  So a pair's sum starts from the difference of the least shares times the
number of kept terms, and is corrected for the terms that at least one of the two holds.
These corrections are made for blocks of terms and tiles of sources, in tasks of bounded size.

Null texts, languages and sources are empty ones.  Every row counts, repeated ones too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citypulse.llm.settled import settled
from citypulse.llm.texts import text_slices, word_bounds
from citypulse.operators.joins import broadcast_if_small

#: Added to every count.
SMOOTHING = 5
SHARES = 1_000_000_000
#: Counts that a task holds before it passes them on.
HELD_COUNTS = 1_000_000
#: Counts behind one block of terms.
BLOCK_COUNTS = 200_000
#: Sources that are compared with as many others in one task.
TILE = 256
#: Places of the table of sources and terms that a task fills at once.
TABLE_CELLS = 2_000_000

_CODES = np.arange(256)
_BETWEEN_TERMS = (_CODES < 0x80) & ~(((_CODES | 32) >= ord("a")) & ((_CODES | 32) <= ord("z")))
_LOWER = np.where((_CODES >= ord("A")) & (_CODES <= ord("Z")), _CODES + 32, _CODES).astype(np.uint8)
_COUNTS = ["lang", "source", "term", "count", "documents"]


def _summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, and the sums of the values of each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], *(np.add.reduceat(v[order], first) if len(keys) else v for v in values)


def _counted(texts: pa.Array, langs: pa.Array, copies: pa.Array) -> Iterator[pa.Table]:
    """Counts of terms and of the documents with them, by language and source."""
    for row, data, offsets in text_slices(texts):
        n = len(offsets) - 1
        starts, ends, before = word_bounds(data, offsets, _BETWEEN_TERMS)
        at = np.append(0, np.cumsum(ends - starts))
        letters = pa.py_buffer(_LOWER[data[~_BETWEEN_TERMS[data]]])
        terms = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(at), letters])
        terms = terms.dictionary_encode()
        width = max(1, len(terms.dictionary))
        owner = np.repeat(np.arange(n), np.diff(before))
        keys = owner * width + terms.indices.to_numpy(zero_copy_only=False)
        keys, counts = _summed(keys, np.ones(len(keys), np.int64))
        owner, term = keys // width, keys % width
        # One row for each source of the term's text.
        own = copies.slice(row, n)
        first = own.offsets.to_numpy().astype(np.int64)
        sources, times = own.flatten().flatten()
        text_of = np.repeat(np.arange(n), np.diff(first))
        groups = pa.table({"lang": langs.slice(row, n).take(pa.array(text_of)), "source": sources})
        coded = [groups.column(c).combine_chunks().dictionary_encode() for c in groups.column_names]
        lang, source = (c.indices.to_numpy(zero_copy_only=False).astype(np.int64) for c in coded)
        group = lang * len(coded[1].dictionary) + source
        spread = np.diff(first)[owner]
        place = np.repeat(first[owner] - first[0] - np.cumsum(spread) + spread, spread) + np.arange(spread.sum())
        copies_there = times.to_numpy()[place]
        keys, counts, documents = _summed(
            group[place] * width + np.repeat(term, spread), np.repeat(counts, spread) * copies_there, copies_there
        )
        group, term = keys // width, keys % width
        names = [
            coded[0].dictionary.take(pa.array(group // max(1, len(coded[1].dictionary)))),
            coded[1].dictionary.take(pa.array(group % max(1, len(coded[1].dictionary)))),
            terms.dictionary.take(pa.array(term)).cast(pa.string()),
        ]
        yield pa.table([*names, counts, documents], _COUNTS)


def _term_counts(batches, most: int) -> Iterator[pa.RecordBatch]:
    """Counts of a task's texts, added up as far as memory allows."""
    held, rows = [], 0

    def added_up() -> pa.Table:
        table = pa.concat_tables(held).group_by(_COUNTS[:3]).aggregate([("count", "sum"), ("documents", "sum")])
        return table.rename_columns(_COUNTS)

    for batch in batches:
        for table in _counted(*map(batch.column, ("text", "lang", "copies"))):
            held.append(table)
            rows += len(table)
            if rows > most:
                held = [added_up()]
                rows = len(held[0])
                if rows > most // 2:
                    yield from held[0].to_batches(max_chunksize=50_000)
                    held, rows = [], 0
    if held:
        yield from added_up().to_batches(max_chunksize=50_000)


def _share(count: str, total: str, terms: str) -> Column:
    return F.expr(
        f"1 + ({SHARES} * CAST({count} + {SMOOTHING} AS DECIMAL(20))) div ({total} + {SMOOTHING} * {terms})"
    )


def _corrections(shares: np.ndarray, least: np.ndarray, held: np.ndarray) -> np.ndarray:
    """For each pair of sources (rows), the sum over the terms (columns) that at least one
    of them holds: difference of their shares, less that of their least shares."""
    own, both = (np.zeros((len(least), len(least)), np.int64) for _ in range(2))
    for i in range(len(least)):
        terms = np.flatnonzero(held[i])
        more = np.abs(shares[:, terms] - shares[i, terms]) - np.abs(least - least[i])[:, None]
        own[i] = more.sum(axis=1)
        both[i] = (more * held[:, terms]).sum(axis=1)
    return own + own.T - both


def _compared(rows: pa.Table, tile: int, cells: int) -> pa.Table:
    """The corrections of one block of terms for all pairs of one or two tiles of sources."""
    first = {c: rows.column(c)[0].as_py() for c in ("lang", "tile_a", "tile_b")}
    number, share = (rows.column(c).to_numpy() for c in ("number", "share"))
    missing = rows.column("term").is_null().to_numpy()
    sources = np.sort(number[missing])  # each source has one row without a term, its least share
    least = np.zeros(len(sources), np.int64)
    least[np.searchsorted(sources, number[missing])] = share[missing]
    terms = rows.column("term").combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy()
    order = np.argsort(terms, kind="stable")[missing.sum() :]
    source, term, share = np.searchsorted(sources, number[order]), terms[order], share[order]
    total = np.zeros((len(sources), len(sources)), np.int64)
    width = max(1, cells // len(sources))
    for start in range(0, int(term[-1]) + 1 if len(term) else 0, width):
        part = slice(*np.searchsorted(term, [start, start + width]))
        table = np.repeat(least[:, None], width, axis=1)
        held = np.zeros(table.shape, bool)
        table[source[part], term[part] - start] = share[part]
        held[source[part], term[part] - start] = True
        total += _corrections(table, least, held)
    a, b = np.triu_indices(len(sources), 1)
    if first["tile_a"] != first["tile_b"]:
        between = sources[a] // tile != sources[b] // tile
        a, b = a[between], b[between]
    langs = pa.array([first["lang"]] * len(a), pa.string())
    return pa.table([langs, sources[a], sources[b], total[a, b]], ["lang", "a", "b", "more"])


def _pairs(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Every source of a language with every other one, and how much they differ."""
    columns = ["lang", "number", "tiles", "blocks", "term", "share"]
    block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rows = counts.select(*columns, F.expr("pmod(xxhash64(term), blocks)").cast("int").alias("block")).union(
        groups.select(*columns[:4], F.lit(None).cast("string"), "least", block.alias("block"))
    )
    size, cells = TILE, TABLE_CELLS
    tile = F.floor(F.col("number") / size).cast("int")
    dealt = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        "lang", "block", F.least(tile, "other").alias("tile_a"), F.greatest(tile, "other").alias("tile_b"),
        "number", "term", "share",
    )
    # A tile meets itself in the tasks for its own pairs only.
    sums = (
        dealt.groupBy("lang", "block", "tile_a", "tile_b")
        .applyInArrow(lambda rows: _compared(rows, size, cells), "lang STRING, a BIGINT, b BIGINT, more BIGINT")
        .groupBy("lang", "a", "b")
        .agg(F.sum("more").alias("more"))
    )
    sides = sums.selectExpr("lang", "inline(array(struct(a, b), struct(b AS a, a AS b)))", "more")
    one = groups.selectExpr("lang", "number AS a", "source", "least", "kept")
    other = groups.selectExpr("lang", "number AS b", "source AS item", "least AS other_least")
    return sides.join(one, ["lang", "a"]).join(other, ["lang", "b"]).select(
        "lang", "source", "item", (F.col("more") + F.col("kept") * F.abs(F.col("least") - F.col("other_least"))).alias("value")
    )


def source_divergence(documents: DataFrame, min_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """For every language and source of ``documents`` (``text``, ``lang``, ``source``), two parts:

    ``pair``
        every other source of the language (``item``) with the sum of differences (``value``);
    ``term``
        the ``top_terms`` terms whose share in the source exceeds that in the whole language by
        most, with the excess.

    ``rank`` counts from 1 within each part, highest value first, ties by ``item``.  A language
    keeps the terms that at least ``min_documents`` of its documents hold.
    """
    texts = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    digested = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    copies = (
        digested.groupBy("lang", "digest", "source")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("lang", "digest")
        .agg(F.collect_list(F.struct("source", "n")).alias("copies"))
    )
    most = HELD_COUNTS
    distinct = digested.groupBy("lang", "digest").agg(F.first("text").alias("text"))
    partial = distinct.join(copies, ["lang", "digest"]).select("lang", "text", "copies").mapInArrow(
        lambda b: _term_counts(b, most), "lang STRING, source STRING, term STRING, count BIGINT, documents BIGINT"
    )
    in_language = Window.partitionBy("lang", "term")
    counts = settled(
        partial.repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
        .withColumn("everywhere", F.sum("documents").over(in_language))
        .where(F.col("everywhere") >= min_documents)
        .select("lang", "source", "term", "count", F.sum("count").over(in_language).alias("lang_count"))
    )
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"), F.count(F.lit(1)).alias("held"))
    kept = counts.groupBy("lang", "term").agg(F.first("lang_count").alias("n")).groupBy("lang").agg(
        F.count(F.lit(1)).alias("kept"), F.sum("n").alias("lang_total")
    )
    # These windows are over sources, not over documents.
    by_language = Window.partitionBy("lang")
    groups = settled(
        texts.select("lang", "source").distinct()
        .join(totals, ["lang", "source"], "left")
        .join(kept, "lang", "left")
        .na.fill(0)
        .withColumn("least", F.when(F.col("kept") > 0, _share("0", "total", "kept")).otherwise(0))
        .withColumn("number", F.row_number().over(by_language.orderBy("source")).cast("bigint") - 1)
        .withColumn("tiles", (1 + F.floor(F.max("number").over(by_language) / TILE)).cast("int"))
        .withColumn("blocks", (1 + F.floor(F.sum("held").over(by_language) / BLOCK_COUNTS)).cast("int"))
    )
    shares = counts.join(broadcast_if_small(groups), ["lang", "source"]).withColumn(
        "share", _share("count", "total", "kept")
    )
    excess = F.col("share") - _share("lang_count", "lang_total", "kept")
    terms = shares.select("lang", "source", F.col("term").alias("item"), excess.alias("value")).where("value > 0")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    def ranked(part: str, rows: DataFrame) -> DataFrame:
        rank = F.row_number().over(order).alias("rank")
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank)

    return ranked("pair", _pairs(shares, groups)).union(ranked("term", terms).where(F.col("rank") <= top_terms))
