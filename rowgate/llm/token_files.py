"""Token ids of a corpus as flat binary files that training code maps into memory.

A corpus folder holds, for each part, ``<name>.ids`` (unsigned token ids, little-endian, one document after
the other; 16-bit where the vocabulary allows, else 32-bit), ``<name>.offsets`` (unsigned 64-bit: where each document begins in the
part, and the part's end) and ``<name>.docs`` (64-bit document ids).  The table ``parts`` lists the
files in order with ``id_bytes``, the size of an id, and ``token_base``, the number of ids in all parts
before, so that base plus offset is a document's place in the whole corpus.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rowgate.llm.tokens import encoder

_PARTS = "part long, name string, n_docs long, n_null_ids long, n_tokens long, id_bytes long"


def _located(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)


def _as_spark_has_it(spark: SparkSession, path: str) -> str:
    """``path`` with the file system that Spark would use for it, where it names none."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    whole = store.makeQualified(place).toString()
    return whole.removeprefix("file:") if whole.startswith("file:/") else whole


def _mapped(path: str, kind: str) -> np.ndarray:
    """A file's numbers: mapped into memory where the file system is mounted, else read."""
    store, name = _located(path)
    if store.get_file_info(name).size == 0:
        return np.zeros(0, kind)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(name, kind, "r")
    with store.open_input_file(name) as file:
        return np.frombuffer(file.read(), kind)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode whole texts, each followed by ``end_id``, into token files in ascending id order.

    ``path`` is a new folder that all executors reach.  Spark range-partitions the rows by id, each
    task writes one part under a name of its own, and only parts whose task succeeded are listed,
    so a repeated task leaves no trace in the corpus.  The bases are prefix sums over the parts.
    Returns the table of parts.

    Null ids come first and read back as null; rows that share an id are ordered by a hash of their
    text; a null text holds the end id alone; other columns are not read; an empty table gives a
    corpus without parts.
    """
    path = _as_spark_has_it(docs.sparkSession, path)
    _located(path)[0].create_dir(_located(path)[1], recursive=True)
    kind = "<u2" if max(Tokenizer.from_file(tokenizer).get_vocab_size(), end_id + 1) <= 2 ** 16 else "<u4"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex[:12]}"
        tokens, lengths, doc_ids = encoder(tokenizer, end_id), [0], []
        store, folder = _located(path)
        store.create_dir(folder, recursive=True)
        with store.open_output_stream(f"{folder}/{name}.ids") as out:
            for batch in batches:
                doc_ids += batch.column(0).to_pylist()
                for ids in tokens.encode(batch.column(1).to_pylist()):
                    lengths.append(len(ids) // 4)
                    out.write(np.frombuffer(ids, "<u4").astype(kind).tobytes())
        offsets = np.cumsum(np.array(lengths, "<u8"), dtype="<u8")
        with store.open_output_stream(f"{folder}/{name}.offsets") as out:
            out.write(offsets.tobytes())
        with store.open_output_stream(f"{folder}/{name}.docs") as out:
            out.write(np.array([i or 0 for i in doc_ids], "<i8").tobytes())
        yield pa.RecordBatch.from_pylist([{
            "part": part, "name": name, "n_docs": len(doc_ids), "n_null_ids": doc_ids.count(None),
            "n_tokens": int(offsets[-1]), "id_bytes": int(kind[-1])}])

    narrow = docs.select(F.col(id_column).cast("long").alias("id"),
                         F.col(text_column).cast("string").alias("text"))
    order = [F.col("id").asc_nulls_first(), F.xxhash64("text")]
    written = (narrow.repartitionByRange(*order).sortWithinPartitions(*order)
               .mapInArrow(write, _PARTS).collect())
    # One row for each part: as many as tasks, whatever the number of documents.
    spark = docs.sparkSession
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    (spark.createDataFrame(written, _PARTS).filter("n_docs > 0")
     .withColumn("token_base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
     .coalesce(1).write.parquet(f"{path}/parts"))
    return spark.read.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str, at_once: int = 4_000_000) -> DataFrame:
    """Every document of a corpus folder: ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (binary).

    ``start`` counts the ids of all documents before; ``ids`` are 32-bit whatever the files hold.  Parts are read in parallel, ``at_once`` ids
    at a time.
    """
    path = _as_spark_has_it(spark, path)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (row for batch in batches for row in batch.to_pylist()):
            ids, offsets, docs = (_mapped(f"{path}/{part['name']}.{end}", kind) for end, kind in
                                  (("ids", f"<u{part['id_bytes']}"), ("offsets", "<u8"), ("docs", "<i8")))
            first = 0
            while first < len(docs):
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + at_once, "right")) - 1)
                last = min(last, len(docs), first + 5000)
                own = offsets[first:last + 1].astype("i8")
                yield pa.RecordBatch.from_arrays([
                    pa.array([None if k < part["n_null_ids"] else int(docs[k]) for k in range(first, last)], pa.int64()),
                    pa.array(own[:-1] + part["token_base"]), pa.array(np.diff(own)),
                    pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(own, own[1:])], pa.binary()),
                ], ["doc_id", "start", "n_tokens", "ids"])
                first = last

    parts = spark.read.parquet(f"{path}/parts")
    return (parts.repartition(max(1, parts.count()))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))
