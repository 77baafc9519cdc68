"""Pack documents into as few sequences of a fixed number of tokens as possible.

Only documents longer than a sequence are cut, into whole sequences and one
shorter first piece.  Whole pieces fill a sequence alone; the others are packed by
a grouping genetic algorithm, whose genes are sequences, not documents:

* a child takes over well-filled sequences of one parent as they are, then those of
  the other parent for which there are documents left; the documents of sequences
  that went (duplicates) are put where they fit best;
* the pieces are dealt at random to islands of bounded size, which evolve side by
  side, and the best-filled sequences of each migrate to the next island.

Documents of one length are interchangeable, so a gene is a list of lengths; that
is what lets it migrate to an island with other documents.  Which document takes
which place is settled at the end.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.llm.settled import identified, settled
from citypulse.llm.texts import text_slices
from citypulse.llm.token_ids import ENCODED_BYTES, encoder

ISLAND_PIECES = 16_384
POPULATION = 4
GENERATIONS = 8
MIGRATIONS = 2
#: Sequences of an island that migrate.
MIGRANTS = 512

_PIECE = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT"
_PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]


def _cut(batches, tokenizer: str, end_id: int, capacity: int) -> Iterator[pa.RecordBatch]:
    encode = encoder(tokenizer).encode_with_end
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    for batch in batches:
        doc_ids = batch.column("doc_id").to_pylist()
        for row, data, offsets in text_slices(batch.column("text"), ENCODED_BYTES):
            ids, at = encode(data, offsets, end_id)
            raw, at, rows = memoryview(ids.astype("<u4").tobytes()), at.tolist(), []
            for doc_id, a, b in zip(doc_ids[row:], at, at[1:]):
                cuts = [a, *range(b - (b - a - 1) // capacity * capacity, b + 1, capacity)]
                rows += [
                    (doc_id, k, s - a, e - s, zlib.crc32(raw[4 * s : 4 * e]))
                    for k, (s, e) in enumerate(zip(cuts, cuts[1:]))
                ]
            columns = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, _PIECE_TYPES)], names
            )


def token_pieces(
    documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    """The pieces of every document: number, start and length in tokens, and the CRC-32
    of the ids as little-endian unsigned 32-bit numbers.  A null text is empty."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    return identified(documents).mapInArrow(
        lambda b: _cut(b, tokenizer, end_id, capacity), _PIECE
    )


def best_fit(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Put each length into the fullest bin with room for it, or else into a new one."""
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has room for exactly r
    for k, one in enumerate(bins):
        if room := capacity - sum(one):
            with_room[room].append(k)
            rooms |= 1 << room
    for length in lengths:
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            k = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
            bins[k].append(length)
        else:
            room, k = capacity, len(bins)
            bins.append([length])
        if room := room - length:
            with_room[room].append(k)
            rooms |= 1 << room
    return bins


def _fitness(bins: list[list[int]]) -> tuple[int, int]:
    """Smaller is better: few bins, then uneven ones, which leave usable room."""
    return len(bins), -sum(sum(b) ** 2 for b in bins)


def crossover(
    genes: list[list[int]], parent: list[list[int]], supply: np.ndarray, capacity: int
) -> list[list[int]]:
    """``genes`` whole, then what the supply of lengths still allows of ``parent``; the
    displaced lengths are put where they fit best, longest first."""
    left, child = supply.tolist(), []
    for one in [*genes, *parent]:
        for k, length in enumerate(one):
            left[length] -= 1
            if left[length] < 0:
                for back in one[: k + 1]:
                    left[back] += 1
                break
        else:
            child.append(list(one))
    displaced = [n for n in range(capacity, 0, -1) for _ in range(left[n])]
    return best_fit(child, displaced, capacity)


def evolve(
    supply: np.ndarray, settlers: list[list[int]], capacity: int, seed: int
) -> list[list[int]]:
    """Pack ``supply[n]`` documents of each length n, starting from ``settlers``: an
    earlier result of this island, or the best sequences of another, or nothing."""
    chance = random.Random(seed)
    fewest = -(-int(supply @ np.arange(len(supply))) // capacity)
    population = [crossover(settlers, [], supply, capacity)]
    while len(population) < POPULATION and len(min(population, key=len)) > fewest:
        blur = chance.uniform(0, capacity / 8) if len(population) > 1 else 0
        lengths = np.repeat(np.arange(len(supply)), supply).tolist()
        lengths.sort(key=lambda n: -n + chance.uniform(0, blur))
        population.append(best_fit([], lengths, capacity))
    for _ in range(GENERATIONS):
        population.sort(key=_fitness)
        if len(population[0]) <= fewest:
            break
        donor, parent = chance.sample(population, 2)
        filled = sorted(donor, key=sum, reverse=True)[: max(1, len(donor) // 2)]
        genes = [b for b in filled if chance.random() < 0.7]
        population[-1] = crossover(genes, parent, supply, capacity)
    return min(population, key=_fitness)


def _packed(bins: list[list[int]]) -> bytes:
    """Bins as lengths, with a zero behind each."""
    return np.array([n for b in bins for n in (*b, 0)], np.uint32).tobytes()


def _unpacked(raw: bytes | None) -> list[list[int]]:
    bins: list[list[int]] = [[]]
    for n in np.frombuffer(raw or b"", np.uint32).tolist():
        bins[-1].append(n) if n else bins.append([])
    return bins[:-1]


def _evolve_islands(frames, capacity: int, migration: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for row in frame.itertuples():
            supply = np.zeros(capacity + 1, np.int64)
            for entry in row.supply:
                supply[entry["length"]] = entry["n"]
            own = _unpacked(row.bins)
            best = evolve(supply, [*_unpacked(row.migrants), *own], capacity, row.island + migration)
            best = min(own or best, best, key=_fitness)
            elite = sorted(best, key=sum, reverse=True)[:MIGRANTS]
            yield pd.DataFrame(
                {"island": [row.island], "supply": [row.supply], "bins": [_packed(best)], "elite": [_packed(elite)]}
            )


def _take_places(pieces: pd.DataFrame, islands: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Give each piece a place of its length in the island's sequences."""
    pieces = pieces.sort_values(["length", "doc_id", "piece", "start"], kind="stable")
    island = int(pieces["island"].iloc[0])
    flat = np.frombuffer(islands["bins"].iloc[0] if len(islands) else b"", np.uint32).astype(np.int64)
    sequence = np.cumsum(flat == 0)
    before = np.cumsum(flat) - flat
    ends = np.flatnonzero(flat == 0)
    begins = np.append(0, before[ends])[:-1] if len(ends) else before
    taken = np.flatnonzero(flat)
    taken = taken[np.argsort(flat[taken], kind="stable")]
    alone = len(pieces) - len(taken)  # whole pieces, which stand last
    ids = np.append(sequence[taken], len(ends) + np.arange(alone))
    offsets = before[taken] - begins[sequence[taken]] if len(taken) else taken
    return pieces.drop(columns="island").assign(
        sequence_id=(island << 32) + ids, offset=np.append(offsets, np.zeros(alone, np.int64))
    )


def pack_documents(
    documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and its ``offset`` there."""
    pieces = settled(token_pieces(documents, tokenizer_file, end_id, capacity))
    n_islands = 1 + pieces.count() // ISLAND_PIECES
    dealt = pieces.withColumn(
        "island", F.expr(f"pmod(xxhash64(doc_id, piece), {n_islands})").cast("int")
    )
    islands = (
        dealt.where(F.col("length") < capacity)
        .groupBy("island", "length")
        .agg(F.count("*").alias("n"))
        .groupBy("island")
        .agg(F.collect_list(F.struct("length", "n")).alias("supply"))
        .selectExpr("island", "supply", "CAST(NULL AS BINARY) AS bins", "CAST(NULL AS BINARY) AS migrants")
    )
    kind = "island INT, supply ARRAY<STRUCT<length: BIGINT, n: BIGINT>>, bins BINARY, elite BINARY"
    for migration in range(MIGRATIONS):
        evolved = settled(
            islands.repartition(n_islands, "island").mapInPandas(
                lambda f, m=migration: _evolve_islands(f, capacity, m), kind
            )
        )
        elite = evolved.selectExpr(f"(island + 1) % {n_islands} AS island", "elite AS migrants")
        islands = evolved.drop("elite").join(elite, "island", "left")
    return (
        dealt.groupBy("island")
        .cogroup(evolved.select("island", "bins").groupBy("island"))
        .applyInPandas(
            lambda left, right: _take_places(left, right, capacity),
            f"{_PIECE}, sequence_id BIGINT, offset BIGINT",
        )
    )
