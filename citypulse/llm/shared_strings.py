"""Remove every byte that lies in a long string which also starts anywhere else.

Equal strings of ``width`` bytes meet through anchors: the anchor of such a string is the place
of the smallest hash of ``GRAM`` bytes in it (the first, of equals), so copies have their anchor
at the same distance from their start.  Strings with one anchor start behind one another.  They are
halved into those that reach far to its left and those that reach far to its right, and each half
makes up a piece of text.  All strings of a piece have its middle in common: the core, which is
over half as long as they are.

* Pieces whose core occurs once hold nothing repeated.
* A piece that occurs twice as a whole is repeated from end to end.
* For the rest, one copy of each different piece goes to a task for its core's bucket, where a
  suffix array puts equal strings next to each other.  There, one symbol stands for the core.

What is found in one copy of a piece holds for all of them.  Matches never cross documents.
Texts are UTF-8 bytes, so what is left is binary: a match may begin or end within a character.
Null texts are empty and stay null.  Each document's id stands for one row; rows that share an
id count as copies of each other, and lose what is found in any of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.llm.hashing import BYTE_BASE, BYTE_NUMBERS, mixed, run_hashes, window_starts
from citypulse.llm.settled import identified, settled
from citypulse.llm.suffixes import suffix_array
from citypulse.llm.texts import text_slices
from citypulse.operators.joins import broadcast_if_small

WIDTH = 400
GRAM = 100
#: Symbols of the pieces that share one suffix array.
BUCKET_SYMBOLS = 256 << 10
#: Tasks that buckets are dealt to, if there are so many.  Spark would merge them into few, as
#: they hold little text for the work they make.
MOST_TASKS = 10_000

_PIECE = pa.schema(
    [(c, pa.int64()) for c in ("doc_id", "core", "content", "start", "count")] + [("before", pa.int32())]
)


def _anchors(grams: np.ndarray, starts: np.ndarray, span: int) -> np.ndarray:
    """Where the smallest of ``span`` hashes from each start on stands."""
    bits = np.uint64(max(20, len(grams).bit_length()))
    least = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    reach = 1
    while 2 * reach <= span:
        least = np.minimum(least[: len(least) - reach], least[reach:])
        reach *= 2
    least = np.minimum(least[starts], least[starts + span - reach])
    return (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def _reach(width: int, gram: int) -> int:
    """Most strings of a piece: half of the places where an anchor can stand in a string."""
    return (width - gram + 2) // 2


def _pieces(batches, width: int, gram: int) -> Iterator[pa.RecordBatch]:
    """Each piece: hashes of its core and of its content, its first string, their number, and the
    bytes ``before`` its core."""
    reach = _reach(width, gram)
    for batch in batches:
        doc_ids = batch.column("doc_id").to_numpy()
        for row, data, offsets in text_slices(batch.column("text")):
            starts, counts = window_starts(offsets, width)
            if not len(starts):
                continue
            numbers, every = BYTE_NUMBERS[data], np.arange(len(data) - gram + 1)
            grams = run_hashes(numbers, every, every + gram, BYTE_BASE)
            anchors = _anchors(grams, starts, width - gram + 1)
            owner = np.repeat(np.arange(len(counts)), counts)
            half = (anchors - starts) // reach
            new = (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1]) | (half[1:] != half[:-1])
            first = np.flatnonzero(np.append(True, new))
            length = np.diff(np.append(first, len(starts)))
            begin = starts[first]
            core = anchors[first] - half[first] * reach
            cores = run_hashes(numbers, core, core + width - reach + 1, BYTE_BASE)
            content = run_hashes(numbers, begin, begin + length + width - 1, BYTE_BASE)
            # The anchor's distance from the start is part of what a piece is.
            content = mixed(content + (anchors[first] - begin).astype(np.uint64))
            own = owner[first]
            columns = [
                doc_ids[row + own], cores.view(np.int64), content.view(np.int64),
                begin - offsets[own], length, core - begin,
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PIECE)], schema=_PIECE)


def _texts_of(batches, width: int, reach: int) -> Iterator[pa.RecordBatch]:
    """The bytes around the core of the wanted pieces of each document."""
    types = {"bucket": pa.int64(), "core": pa.int64(), "content": pa.int64(), "before": pa.int32(), "around": pa.binary()}
    for batch in batches:
        for k in range(batch.num_rows):
            raw = (batch.column("text")[k].as_py() or "").encode()
            wanted = batch.column("wanted")[k].as_py()
            for w in wanted:
                core = w["start"] + w["before"]
                behind = core + width - reach + 1
                w["around"] = raw[w["start"] : core] + raw[behind : w["start"] + w["count"] + width - 1]
            yield pa.RecordBatch.from_arrays([pa.array([w[c] for w in wanted], t) for c, t in types.items()], list(types))


def repeated_strings(cores: np.ndarray, before: np.ndarray, around: list[bytes], length: int) -> list[np.ndarray]:
    """Starts of the strings in each piece that also start elsewhere in them.

    A piece is ``before`` bytes, one symbol for its core, and the rest of the bytes ``around`` it;
    its strings have ``length`` symbols, the core among them.
    """
    raw = np.frombuffer(b"".join(around), np.uint8)
    sizes = np.array([len(p) for p in around])
    at = np.cumsum(sizes) - sizes
    # A zero before each piece keeps strings within it.
    places = np.column_stack([at, at + before]).ravel()
    nothing = np.zeros_like(cores)
    _, core_symbols = np.unique(cores, return_inverse=True)
    symbols = np.insert(raw.astype(np.int64) + 1, places, np.column_stack([nothing, core_symbols + 257]).ravel())
    numbers = np.insert(BYTE_NUMBERS[raw], places, np.column_stack([nothing, cores]).ravel().view(np.uint64))
    at, sizes = at + 2 * np.arange(len(at)) + 1, sizes + 1
    order = suffix_array(symbols)
    whole = np.zeros(len(symbols), bool)
    for a, n in zip(at, sizes):
        whole[a : a + n - length + 1] = True
    order = order[whole[order]]
    hashes = run_hashes(numbers, order, order + length, BYTE_BASE)
    same = np.append(hashes[1:] == hashes[:-1], False)
    same[1:] |= same[:-1].copy()
    found = np.zeros(len(symbols), bool)
    found[order[same]] = True
    return [np.flatnonzero(found[a : a + n]) for a, n in zip(at, sizes)]


def _runs(starts: np.ndarray, width: int) -> list[dict]:
    """Strings that start at sorted places, as maximal spans of bytes."""
    if not len(starts):
        return []
    gap = np.flatnonzero(starts[1:] > starts[:-1] + width)
    begin, last = starts[np.append(0, gap + 1)], starts[np.append(gap, len(starts) - 1)]
    return [{"start": a, "end": b + width} for a, b in zip(begin.tolist(), last.tolist())]


def _compare(table: pa.Table, width: int, reach: int) -> pa.Table:
    cores, before = (table.column(c).to_numpy() for c in ("core", "before"))
    found = repeated_strings(cores, before, table.column("around").to_pylist(), reach)
    spans = [_runs(starts, width) for starts in found]
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.table({"content": table.column("content"), "spans": pa.array(spans, kind)})


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, own in zip(texts, spans, strict=True):
        raw, kept, at, n_spans = (text.as_py() or "").encode(), [], 0, 0
        end = -1
        for start, stop in sorted((s["start"], s["end"]) for s in own.as_py() or []):
            n_spans += start > end
            if start > at:
                kept.append(raw[at:start])
            at = end = max(at, stop)
        left = b"".join([*kept, raw[at:]])
        rows.append((len(raw), len(raw) - len(left), n_spans, left if text.is_valid else None))
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    columns = zip(*rows, strict=True) if rows else [[]] * 4
    return pa.StructArray.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, types)], ["n_bytes", "n_removed", "n_spans", "kept"]
    )


def without_repeated_strings(documents: DataFrame, width: int = WIDTH, gram: int = GRAM) -> DataFrame:
    """Every document with ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and the
    bytes ``kept``."""
    texts, reach = identified(documents), _reach(width, gram)
    pieces = settled(texts.mapInArrow(
        lambda b: _pieces(b, width, gram),
        "doc_id BIGINT, core BIGINT, content BIGINT, start BIGINT, count BIGINT, before INT",
    ))
    one = F.min(F.struct("doc_id", "start", "count", "before")).alias("one")
    contents = pieces.groupBy("core", "content").agg(F.count("*").alias("copies"), one)
    cores = contents.groupBy("core").agg(F.count("*").alias("variants"), F.sum("copies").alias("all"))
    cores = cores.where("all > 1")
    contents = settled(contents.join(cores, "core").drop("all"))
    compared = contents.where("variants > 1")
    size = compared.agg(F.coalesce(F.sum(F.col("one.count") + reach), F.lit(0))).first()[0]
    buckets = 1 + size // BUCKET_SYMBOLS
    bucket = F.pmod(F.xxhash64("core"), F.lit(buckets)).alias("bucket")
    wanted = (
        compared.select("one.doc_id", F.struct(bucket, "core", "content", "one.start", "one.count", "one.before").alias("piece"))
        .groupBy("doc_id")
        .agg(F.collect_list("piece").alias("wanted"))
    )
    found = (
        texts.join(broadcast_if_small(settled(wanted)), "doc_id")
        .mapInArrow(lambda b: _texts_of(b, width, reach), "bucket BIGINT, core BIGINT, content BIGINT, before INT, around BINARY")
        .repartition(min(buckets, MOST_TASKS), "bucket")
        .groupBy("bucket")
        .applyInArrow(lambda t: _compare(t, width, reach), "content BIGINT, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>")
        .where("size(spans) > 0")
    )
    partly = compared.where("copies = 1").select("content").join(found, "content")
    copied = contents.where("copies > 1").select(
        "content",
        F.array(F.struct(F.lit(0).cast("bigint").alias("start"), (F.col("one.count") + width - 1).alias("end"))).alias("spans"),
    )
    spans = (
        pieces.join(partly.unionByName(copied), "content")
        .select("doc_id", "start", F.explode("spans").alias("span"))
        .select("doc_id", F.struct((F.col("start") + F.col("span.start")).alias("start"), (F.col("start") + F.col("span.end")).alias("end")).alias("span"))
        .groupBy("doc_id")
        .agg(F.collect_list("span").alias("spans"))
    )
    cut = F.arrow_udf(_cut, "struct<n_bytes: bigint, n_removed: bigint, n_spans: bigint, kept: binary>")
    return texts.join(settled(spans), "doc_id", "left").select("doc_id", cut("text", "spans").alias("cut")).select("doc_id", "cut.*")
