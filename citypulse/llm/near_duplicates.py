"""Near duplicates: documents whose sets of five-word shingles have a high Jaccard similarity.

1. Every document gets a SetSketch: for each of ``REGISTERS`` hash functions the
   smallest hash of its shingles, on a scale of powers of ``SCALE`` cut off at both
   ends.  Such registers merge by maxima and agree about as often as the sets do.
2. Documents with equal sets form a class, which goes on as its smallest id.
3. Classes that agree in a whole band of registers are candidates.  The smallest of
   a band stands for it, so a band held by n classes makes n links, not n * n.
4. Candidates that hang together meet in one group with their full sets.  There the
   similarity of a pair is first estimated from both sketches by maximum likelihood;
   pairs that may reach the threshold and aren't yet connected are compared in full.

Only full comparisons make links.  A pair at the very threshold shares no band with a
probability of ``(1 - threshold ** BAND) ** (REGISTERS / BAND)``, 8 in a million for 0.85.

Words are lower-cased in A-Z.  A text of fewer than five words is one shingle; one
without words, or a null, has none and is linked with nothing.  Rows that share an id
share the fate of that id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.llm.hashing import WORD_BASE, run_hashes, word_hashes
from citypulse.llm.settled import identified, settled
from citypulse.llm.texts import text_slices, word_bounds
from citypulse.operators.components import connected_components
from citypulse.operators.joins import broadcast_if_small

SHINGLE_WORDS = 5
REGISTERS = 100
BAND = 5
SCALE = 1.001
#: Standard errors of the estimate below the threshold at which a pair is still compared.
MARGIN = 5

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FACTORS = np.random.default_rng(5).integers(0, 2**32, (REGISTERS, 2), np.uint32) | np.uint32(1)

_SKETCH = "doc_id BIGINT, n_shingles BIGINT, set_key BINARY, registers BINARY"


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's shingles."""
    data = _LOWER[data]
    begins, ends, first = word_bounds(data, offsets)
    n = np.diff(first)
    counts = np.where(n < SHINGLE_WORDS, np.minimum(n, 1), n - SHINGLE_WORDS + 1)
    at = np.append(0, np.cumsum(counts))
    starts = np.repeat(first[:-1] - at[:-1], counts) + np.arange(at[-1])
    widths = np.repeat(np.minimum(n, SHINGLE_WORDS), counts)
    hashes = run_hashes(word_hashes(data, begins, ends), starts, starts + widths, WORD_BASE)
    return [np.unique(hashes[a:b]) for a, b in zip(at, at[1:])]


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of registers for each set; none may be empty."""
    flat = np.concatenate(sets)
    first = np.append(0, np.cumsum([len(s) for s in sets])[:-1])
    low, high = flat.astype(np.uint32), (flat >> np.uint64(32)).astype(np.uint32)
    least = np.empty((len(sets), REGISTERS))
    for k, (a, b) in enumerate(_FACTORS):
        least[:, k] = np.minimum.reduceat(low * a + high * b, first)
    exponential = -np.log1p(-(least + 0.5) / 2**32) / 20
    return np.clip(1 - np.log(exponential) / np.log(SCALE), 0, 65535).astype(np.uint16)


def estimated_similarity(one, many, n_one, n_many) -> np.ndarray:
    """Maximum likelihood estimate of the Jaccard similarity of one set with each of many,
    from how many registers are larger, equal and smaller, and the sizes of the sets."""
    larger, equal = (one > many).sum(axis=1), (one == many).sum(axis=1)
    smaller = REGISTERS - larger - equal
    u = n_one / (n_one + n_many)
    v = 1 - u
    b = u**2 * (equal + smaller) + v**2 * (equal + larger)
    root = np.sqrt(np.maximum(b**2 - 4 * REGISTERS * equal * (u * v) ** 2, 0))
    return (b - root) / (2 * REGISTERS * u * v)


def _sketch(batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_slices(batch.column("text")):
            sets = shingle_sets(data, offsets)
            full = np.flatnonzero([len(s) for s in sets])
            registers: list[bytes | None] = [None] * len(sets)
            keys: list[bytes | None] = [None] * len(sets)
            if len(full):
                for k, own in zip(full, sketches([sets[k] for k in full]), strict=True):
                    registers[k] = own.tobytes()
                    # Two sums over the set are its fingerprint.
                    sums = sets[k].sum(), (sets[k] * (sets[k] >> np.uint64(7) | np.uint64(1))).sum()
                    keys[k] = np.array([*sums, len(sets[k])], np.uint64).tobytes()
            columns = [
                batch.column("doc_id")[row : row + len(sets)],
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(keys, pa.binary()),
                pa.array(registers, pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(
                columns, ["doc_id", "n_shingles", "set_key", "registers"]
            )


def _with_sets(batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_slices(batch.column("text")):
            sets = shingle_sets(data, offsets)
            own = slice(row, row + len(sets))
            yield pa.RecordBatch.from_arrays(
                [batch.column("group")[own], batch.column("doc_id")[own],
                 pa.array([s.tobytes() for s in sets], pa.binary())],
                ["group", "doc_id", "shingles"],
            )


def link(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A number for each set, equal for those connected by pairs of at least ``percent``.

    First all are compared with a central one, which settles most groups of copies.  Then
    each set that is left is compared with those it may be linked to and isn't connected
    with, most similar first.
    """
    sizes = np.array([len(s) for s in sets])
    registers = sketches(sets)
    parts = np.arange(len(sets))

    def similar(common, one, other):
        return 100 * common >= percent * (one + other - common)

    central = int((registers == np.median(registers, axis=0)).sum(axis=1).argmax())
    flat, own = np.concatenate(sets), sets[central]
    place = np.minimum(np.searchsorted(own, flat), len(own) - 1)
    common = np.add.reduceat(own[place] == flat, np.append(0, np.cumsum(sizes)[:-1]), dtype=np.int64)
    parts[similar(common, len(own), sizes)] = central
    least = percent / 100
    lowest = least - MARGIN * np.sqrt(least * (1 - least) / REGISTERS)
    for k in np.flatnonzero(parts != central):
        fits = 100 * np.minimum(sizes, sizes[k]) >= percent * np.maximum(sizes, sizes[k])
        others = np.flatnonzero(fits & (parts != parts[k]))
        guess = estimated_similarity(registers[k], registers[others], sizes[k], sizes[others])
        for j in others[np.argsort(-guess, kind="stable")][: (guess >= lowest).sum()]:
            if parts[j] != parts[k]:
                common = len(np.intersect1d(sets[j], sets[k], assume_unique=True))
                if similar(common, sizes[j], sizes[k]):
                    parts[parts == parts[k]] = parts[j]
    return parts


def _link_group(table: pa.Table, percent: int) -> pa.Table:
    ids = table.column("doc_id").to_numpy()
    ids, first = np.unique(ids, return_index=True)
    raw = table.column("shingles")
    parts = link([np.frombuffer(raw[int(k)].as_py(), np.uint64) for k in first], percent)
    smallest = np.full(len(ids), ids[-1])
    np.minimum.at(smallest, parts, ids)
    return pa.table({"class_id": ids, "component_id": smallest[parts]})


def near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Every document with ``n_shingles`` and ``component_id``, the smallest id that links of
    at least ``percent`` similarity lead to, itself included."""
    texts = identified(documents)
    sketched = settled(texts.mapInArrow(_sketch, _SKETCH))
    classes = settled(
        sketched.where("n_shingles > 0")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("class_id"), F.first("registers").alias("registers"))
    )
    width = 2 * BAND
    keys = [
        F.xxhash64(F.lit(k), F.substring("registers", 1 + k * width, width))
        for k in range(REGISTERS // BAND)
    ]
    bands = classes.select("class_id", F.explode(F.array(*keys)).alias("band"))
    stars = bands.groupBy("band").agg(F.min("class_id").alias("b"), F.max("class_id").alias("last"))
    edges = bands.join(stars.where("b < last"), "band").selectExpr("class_id AS a", "b")
    groups = settled(connected_components(edges)).selectExpr("node AS doc_id", "component AS group")
    linked = (
        texts.join(broadcast_if_small(groups), "doc_id")
        .mapInArrow(_with_sets, "group BIGINT, doc_id BIGINT, shingles BINARY")
        .groupBy("group")
        .applyInArrow(lambda t: _link_group(t, percent), "class_id BIGINT, component_id BIGINT")
    )
    components = classes.select("set_key", "class_id").join(linked, "class_id", "left")
    return sketched.join(components, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "class_id", "doc_id").alias("component_id")
    )
