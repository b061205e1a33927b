"""Token ids of all documents in flat binary files, with 64-bit document offsets.

A token set is a folder of shards in ascending document order.  Shard ``n`` is

* ``NAME.ids``: token ids, one after the other, as unsigned little-endian integers
  of 2 bytes if the vocabulary allows it and else 4;
* ``NAME.offsets``: where each document begins in the shard, and the end of the
  last one, as 64-bit integers;
* ``NAME.keys``: an Arrow file with the documents' ids.

``shards.parquet`` lists the shards with the number of ids before each, so any
document is found in the whole set by base plus offset.  Readers map the flat
files into memory.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.window import Window

from ..session import materialize
from .tokens import byte_encoder, load_tokenizer
from .words import LARGE_SLICE_BYTES, text_slices

SHARD = "shard int, name string, width int, documents long, ids long"


def qualified(spark: SparkSession, path: str) -> str:
    """The path with the scheme of its store, as tasks on any machine need it."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    text = system.makeQualified(hadoop_path).toString()
    return text.replace("file:/", "file:///", 1) if not text.startswith("file:///") else text


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, path: str,
                      id_col: str = "doc_id") -> DataFrame:
    """Encode every whole text, append ``end_id`` and write all ids under ``path``.

    Documents are laid out in ascending order of ``id_col`` (nulls first;
    repeated ids side by side); null texts count as empty.  Returns the shard
    table.  Each attempt of a task writes files of its own name, and only those
    of attempts that succeeded are listed.
    """
    spark = docs.sparkSession
    vocabulary = load_tokenizer(tokenizer).get_vocab_size(with_added_tokens=True)
    dtype = np.dtype("<u2" if max(vocabulary - 1, end_id) < 1 << 16 else "<u4")
    root = qualified(spark, path)

    def write(batches):
        encode = byte_encoder(tokenizer)
        shard = TaskContext.get().partitionId()
        name = f"{shard:06d}-{uuid.uuid4().hex}"
        store, folder = fs.FileSystem.from_uri(root)
        store.create_dir(folder, recursive=True)
        total, documents, keys = 0, 0, None
        with store.open_output_stream(f"{folder}/{name}.ids") as ids_file, \
                store.open_output_stream(f"{folder}/{name}.offsets") as offsets_file, \
                store.open_output_stream(f"{folder}/{name}.keys") as keys_file:
            for batch in batches:
                for part in text_slices(batch, limit=LARGE_SLICE_BYTES):
                    ids, counts = encode(part.column("text"))
                    ids = np.insert(ids, np.cumsum(counts), end_id)
                    ends = total + np.cumsum(counts + 1)
                    ids_file.write(ids.astype(dtype).tobytes())
                    offsets_file.write((ends - counts - 1).astype("<i8").tobytes())
                    total, documents = int(ends[-1]), documents + part.num_rows
                    part = part.select([id_col])
                    keys = keys or pa.ipc.new_file(keys_file, part.schema)
                    keys.write_batch(part)
            offsets_file.write(np.array([total], "<i8").tobytes())
            if keys:
                keys.close()
        if documents:
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard, "name": name, "width": dtype.itemsize,
                  "documents": documents, "ids": total}],
                schema=pa.schema([("shard", pa.int32()), ("name", pa.string()),
                                  ("width", pa.int32()), ("documents", pa.int64()),
                                  ("ids", pa.int64())]))

    ordered = docs.select(id_col, "text").repartitionByRange(id_col).sortWithinPartitions(id_col)
    shards = materialize(ordered.mapInArrow(write, SHARD))
    # One row per written shard: the running sum over them is small at any corpus size.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    based = shards.withColumn("base", F.coalesce(F.sum("ids").over(before), F.lit(0)))
    based.write.parquet(f"{path.rstrip('/')}/shards.parquet")
    return spark.read.parquet(f"{path.rstrip('/')}/shards.parquet")


def _mapped(store, path: str, dtype: str) -> np.ndarray:
    """A flat file as an array: mapped into memory where the store is a local file system."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, mode="r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer(), dtype)


def read_token_files(spark: SparkSession, path: str, summarise, columns: dict,
                     id_col: str = "doc_id") -> DataFrame:
    """Read a token set back: one row (id, start, n_tokens, ...) per document.

    ``start`` counts the ids of all documents before it in the whole set.
    ``summarise(ids, offsets)`` gets a shard's ids and the offsets of some of
    its documents, and returns the arrays of the further ``columns`` (name to
    Spark type); pass a function that returns the ids themselves to get them.
    """
    shards = spark.read.parquet(f"{path.rstrip('/')}/shards.parquet")
    root = qualified(spark, path)
    first = shards.select("name").first()
    if first is None:
        return spark.createDataFrame([], StructType([
            StructField(id_col, LongType()), StructField("start", LongType()),
            StructField("n_tokens", LongType()),
            *[StructField(n, t) for n, t in columns.items()]]))
    store, folder = fs.FileSystem.from_uri(root)
    with store.open_input_file(f"{folder}/{first.name}.keys") as file:
        key_type = pa.ipc.open_file(file).schema.field(id_col).type
    from pyspark.sql.pandas.types import from_arrow_type

    schema = StructType([StructField(id_col, from_arrow_type(key_type)),
                         StructField("start", LongType()), StructField("n_tokens", LongType()),
                         *[StructField(n, t) for n, t in columns.items()]])

    def read(batches):
        store, folder = fs.FileSystem.from_uri(root)
        for batch in batches:
            for shard in batch.to_pylist():
                file = f"{folder}/{shard['name']}"
                ids = _mapped(store, f"{file}.ids", f"<u{shard['width']}")
                offsets = _mapped(store, f"{file}.offsets", "<i8")
                with store.open_input_file(f"{file}.keys") as keys_file:
                    keys, done = pa.ipc.open_file(keys_file), 0
                    for n in range(keys.num_record_batches):
                        part = keys.get_batch(n)
                        cuts = offsets[done:done + part.num_rows + 1]
                        yield pa.RecordBatch.from_arrays(
                            [part.column(0), pa.array(shard["base"] + cuts[:-1]),
                             pa.array(np.diff(cuts)), *summarise(ids, cuts)],
                            names=schema.names)
                        done += part.num_rows

    return shards.repartition(shards.count(), "shard").mapInArrow(read, schema)
