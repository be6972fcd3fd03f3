"""Token ids in Arrow stream files of equal-length sequences.

Each file holds the documents of one range of ascending ids.  A record
batch holds sequences as fixed-size lists: ``ids`` (16 bits each if the
vocabulary fits), ``mask``, false for the padding that only a file's last
sequence has, and ``ends``, true for a document's last token.  ``doc_ids``
lists the documents that end in the sequence.  A memory-mapped file gives
any sequence without copying.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.token_encoder import shared_tokenizer, worker_encoder
from reelhouse.session import Scratch, fresh_dir
from reelhouse.sources.catalogue import read_table

SEQUENCE, BATCH_SEQUENCES, END_ID, TOKENIZER = 1024, 256, 2, "word_bpe_49k.json"


def file_schema(sequence: int, vocabulary: int) -> pa.Schema:
    flags = pa.list_(pa.bool_(), sequence)
    ids = pa.list_(pa.uint16() if vocabulary <= 1 << 16 else pa.uint32(), sequence)
    return pa.schema([("ids", ids), ("mask", flags), ("ends", flags), ("doc_ids", pa.list_(pa.int64()))])


def _writer(tokenizer: Broadcast, folder: str, end_id: int, sequence: int):
    end = np.array([end_id], "<u4").tobytes()

    def batch_of(schema: pa.Schema, ids: np.ndarray, lasts: np.ndarray, doc_ids: list) -> pa.RecordBatch:
        """Whole sequences; ``lasts`` are the places of documents' last ids."""
        padded = -(-len(ids) // sequence) * sequence
        ends = np.zeros(padded, bool)
        ends[lasts] = True
        bounds = np.searchsorted(lasts, np.arange(0, padded + 1, sequence)).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(doc_ids, pa.int64()))
        values = np.zeros(padded, schema.field("ids").type.value_type.to_pandas_dtype())
        values[: len(ids)] = ids
        arrays = [pa.FixedSizeListArray.from_arrays(pa.array(v), sequence) for v in (values, np.arange(padded) < len(ids), ends)]
        return pa.RecordBatch.from_arrays([*arrays, lists], schema=schema)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write one file; report it only once it is complete."""
        context, encoder = TaskContext.get(), worker_encoder(tokenizer)
        schema = file_schema(sequence, max(end_id + 1, encoder.tokenizer.get_vocab_size()))
        store, place = fs.FileSystem.from_uri(folder)
        name = f"{context.partitionId():06d}-{context.taskAttemptId()}.arrow"  # a repeated task writes a file of its own
        sink = writer = None
        parts, lasts, doc_ids, held, total, documents = [], [], [], 0, 0, 0

        def put(size: int) -> None:
            nonlocal parts, lasts, doc_ids, held
            ids = np.frombuffer(b"".join(parts), "<u4")
            ends = np.array(lasts, np.int64)
            done = int(np.searchsorted(ends, size))
            writer.write_batch(batch_of(schema, ids[:size], ends[:done], doc_ids[:done]))
            parts, lasts, doc_ids, held = [ids[size:].tobytes()], (ends[done:] - size).tolist(), doc_ids[done:], held - size

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                if writer is None:
                    store.create_dir(place, recursive=True)
                    sink = store.open_output_stream(f"{place}/{name}")
                    writer = pa.ipc.new_stream(sink, schema)
                ids = encoder.encode(text.as_py()) + end
                parts.append(ids)
                held, total, documents = held + len(ids) // 4, total + len(ids) // 4, documents + 1
                lasts.append(held - 1)
                doc_ids.append(doc_id)
                while held >= sequence * BATCH_SEQUENCES:
                    put(sequence * BATCH_SEQUENCES)
        if writer is not None:
            if held:
                put(held)
            writer.close()
            sink.close()
            yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"], "part": pa.array([context.partitionId()], pa.int32()), "documents": [documents], "tokens": [total]})

    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer: str = TOKENIZER, tokenizer_dir: str | None = None,
                      end_id: int = END_ID, sequence: int = SEQUENCE) -> DataFrame:
    """Write all documents' ids, in ascending doc_id order, to files under ``folder``.

    ``folder`` is a URI or path that all executors share.  Returns one row
    per file: file, part (its order), documents, tokens and start, the
    number of ids in all files before it.  Null texts are empty; rows
    without an id come first; an empty table gives no file.
    """
    scratch = Scratch(docs.sparkSession, "token-files")
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(ranges, "doc_id").sortWithinPartitions("doc_id")
    files = scratch.save(ordered.mapInArrow(
        _writer(shared_tokenizer(docs.sparkSession, tokenizer, tokenizer_dir), folder, end_id, sequence), "file string, part int, documents long, tokens long"
    ))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each file, with a checksum over their ids."""
    for batch in batches:
        for file, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
            store, place = fs.FileSystem.from_uri(file)
            length = checksum = 0
            with store.open_input_stream(place) as source:
                for sequences in pa.ipc.open_stream(source):
                    mask = sequences.column("mask").flatten().to_numpy(zero_copy_only=False)
                    ids = sequences.column("ids").flatten().to_numpy()[mask].astype("<u4")
                    ends = np.flatnonzero(sequences.column("ends").flatten().to_numpy(zero_copy_only=False)) + 1
                    rows, at = [], 0
                    for doc_id, end in zip(sequences.column("doc_ids").flatten().to_pylist(), ends.tolist()):
                        length += end - at
                        rows.append((doc_id, start, length, zlib.crc32(ids[at:end], checksum)))
                        start, length, checksum, at = start + length, 0, 0, end
                    checksum, length = zlib.crc32(ids[at:], checksum), length + len(ids) - at
                    if rows:
                        columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(files: DataFrame) -> DataFrame:
    """Documents as found in the files that ``write_token_files`` lists.

    Returns doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32, the checksum of its ids as little-endian unsigned integers.
    """
    return files.select("file", "start").repartition(max(1, files.count())).mapInArrow(
        _read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def open_sequences(path: str) -> pa.Table:
    """Memory-map a local file: row i is sequence i, read without copying."""
    return pa.ipc.open_stream(pa.memory_map(path)).read_all()


def token_file_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write the whole ``documents`` table to token files and read it back."""
    return read_token_files(write_token_files(read_table(spark, root, "documents", "doc_id", "text"), fresh_dir(spark, "tokens")))
