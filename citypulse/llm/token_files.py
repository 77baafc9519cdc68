"""Token ids of a corpus in Arrow files that can be read at any place without copying.

The documents are dealt to tasks by ranges of their id, and each task writes one
pair of files in the Arrow file format:

``<name>.tokens.arrow``
    ``ids`` and ``mask``, lists of the fixed length ``sequence_length``: the ids of
    the task's documents behind one another, cut into equal sequences.  The last one
    is filled up with zeros, where the mask is false.  Every batch but the last has
    ``BATCH_SEQUENCES`` rows, so sequence i is row i % n of batch i // n.

``<name>.documents.arrow``
    ``doc_id``, ``start`` and ``n_tokens``: where each document begins in its file.

Names are new in each attempt at a task; the table returned by
:func:`write_token_files` names those that count.  Null texts are empty: such a
document has its end id alone.  Rows that share an id stand in the order of their texts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from citypulse.llm.settled import identified, settled
from citypulse.llm.texts import text_slices
from citypulse.llm.token_ids import ENCODED_BYTES, encoder

SEQUENCE_LENGTH = 1024
BATCH_SEQUENCES = 256

_DOCUMENT = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
_FILE = "name STRING, first_id BIGINT, n_documents BIGINT, n_tokens BIGINT"


def _tokens_schema(length: int, narrow: bool) -> pa.Schema:
    kind = pa.uint16() if narrow else pa.uint32()
    return pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])


def _write_sequences(out, schema: pa.Schema, ids: np.ndarray) -> None:
    """Write ids whose number is a multiple of the sequence length, unless they are the last."""
    length = schema.field("ids").type.list_size
    mask = np.ones(-(-len(ids) // length) * length, bool)
    mask[len(ids) :] = False
    values = np.zeros(len(mask), schema.field("ids").type.value_type.to_pandas_dtype())
    values[: len(ids)] = ids
    columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), length) for x in (values, mask)]
    out.write_batch(pa.RecordBatch.from_arrays(columns, schema=schema))


def _write(batches, folder: str, tokenizer: str, end_id: int, length: int, narrow: bool):
    """Write the documents of one task, a batch of sequences at a time."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    name, encode = uuid.uuid4().hex, encoder(tokenizer).encode_with_end
    schema, step = _tokens_schema(length, narrow), BATCH_SEQUENCES * length
    held, first_id, n_documents, written = np.zeros(0, np.uint32), None, 0, 0
    with (
        store.open_output_stream(f"{path}/{name}.tokens.arrow") as tokens,
        store.open_output_stream(f"{path}/{name}.documents.arrow") as documents,
        pa.ipc.new_file(tokens, schema) as out,
        pa.ipc.new_file(documents, _DOCUMENT) as index,
    ):
        for batch in batches:
            doc_ids = batch.column("doc_id")
            for row, data, offsets in text_slices(batch.column("text"), ENCODED_BYTES):
                ids, at = encode(data, offsets, end_id)
                own = doc_ids.slice(row, len(at) - 1)
                first_id = own[0].as_py() if first_id is None else first_id
                start = at[:-1] + (written + len(held))
                index.write_batch(
                    pa.RecordBatch.from_arrays([own, start, np.diff(at)], schema=_DOCUMENT)
                )
                n_documents += len(own)
                held = np.concatenate([held, ids])
                whole = len(held) // step * step
                for k in range(0, whole, step):
                    _write_sequences(out, schema, held[k : k + step])
                held, written = held[whole:], written + whole
        if len(held):
            _write_sequences(out, schema, held)
    row = {"name": name, "first_id": first_id, "n_documents": n_documents}
    yield pa.RecordBatch.from_pylist(
        [row | {"n_tokens": written + len(held)}],
        pa.schema([("name", pa.string()), *((c, pa.int64()) for c in list(row)[1:] + ["n_tokens"])]),
    )


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Write all documents to ``folder`` (a path or URI that every machine reaches), in
    ascending order of their ids, and return a row for each pair of files."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    narrow = max(encoder(tokenizer).vocabulary_size, end_id + 1) <= 1 << 16
    ordered = identified(documents).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return settled(
        ordered.mapInArrow(
            lambda b: _write(b, folder, tokenizer, end_id, sequence_length, narrow), _FILE
        )
    ).where("n_documents > 0")


class TokenFile:
    """One pair of files, mapped into memory where the store allows it."""

    def __init__(self, folder: str, name: str):
        store, path = fs.FileSystem.from_uri(folder)
        if isinstance(store, fs.LocalFileSystem):
            opened = [pa.memory_map(f"{path}/{name}.{x}.arrow") for x in ("tokens", "documents")]
        else:
            opened = [store.open_input_file(f"{path}/{name}.{x}.arrow") for x in ("tokens", "documents")]
        self._tokens, self._documents = map(pa.ipc.open_file, opened)
        self._length = self._tokens.schema.field("ids").type.list_size

    def sequence(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of the ``i``-th sequence."""
        batch = self._tokens.get_batch(i // BATCH_SEQUENCES)
        ids, mask = (batch.column(c)[i % BATCH_SEQUENCES].values for c in ("ids", "mask"))
        return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)

    def tokens(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from place ``start`` of the file on."""
        step = BATCH_SEQUENCES * self._length
        parts = []
        for k in range(start // step, -(-(start + count) // step)):
            ids = self._tokens.get_batch(k).column("ids").flatten().to_numpy()
            parts.append(ids[max(start - k * step, 0) : start + count - k * step])
        return np.concatenate(parts) if len(parts) != 1 else parts[0]

    def documents(self) -> Iterator[pa.RecordBatch]:
        for k in range(self._documents.num_record_batches):
            yield self._documents.get_batch(k)


def _read(batches, folder: str) -> Iterator[pa.RecordBatch]:
    kind = pa.schema([*_DOCUMENT, ("ids", pa.binary())])
    for batch in batches:
        for name, before in zip(*(batch.column(c).to_pylist() for c in ("name", "before"))):
            file = TokenFile(folder, name)
            for part in file.documents():
                starts, counts = (part.column(c).to_numpy() for c in ("start", "n_tokens"))
                for at in range(0, len(starts), 500):
                    own = slice(at, at + 500)
                    ids = [
                        file.tokens(s, n).astype("<u4").tobytes()
                        for s, n in zip(starts[own].tolist(), counts[own].tolist())
                    ]
                    columns = [part.column("doc_id")[own], starts[own] + before, counts[own], ids]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(columns, kind.types)], schema=kind
                    )


def read_token_files(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """Every document of the files with ``start`` (ids before it in the whole corpus),
    ``n_tokens`` and its ``ids`` as little-endian unsigned 32-bit numbers.

    The list of files passes through the driver, as Spark's own lists of files do.
    """
    listed = files.orderBy("first_id").collect()
    before = accumulate((f.n_tokens for f in listed), initial=0)
    rows = [(f.name, n) for f, n in zip(listed, before)]
    named = spark.createDataFrame(rows, "name STRING, before BIGINT")
    return named.repartition(max(1, len(rows)), "name").mapInArrow(
        lambda b: _read(b, folder), "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    )
