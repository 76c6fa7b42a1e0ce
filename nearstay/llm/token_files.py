"""Read and write a corpus as flat token id files that can be memory-mapped for training.

A folder contains `manifest`, a Parquet table with one row per shard, and three files per shard in `shards`:

- `<name>.bin`: the concatenated token ids of the shard's documents, stored as uint16 if the
  vocabulary fits and as uint32 otherwise.
- `<name>.idx`: uint64 offsets into the token ids, one per document plus a final end offset.
- `<name>.doc`: an int64 id and a one-byte null flag (1 if the id is null) for each document.

All values are little-endian. A shard's `token_base`, a prefix sum over the manifest, converts its local
offsets to corpus-wide offsets. Each task attempt writes to a unique file name and only files listed in
the manifest are read, so failed and speculative attempts are safe.
"""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from nearstay.llm.arrays import run_offsets, to_binary
from nearstay.llm.corpus import stored, select_texts
from nearstay.llm.tokenizing import ID_TYPE, Encoder
from nearstay.operators.ordering import with_running_totals
from nearstay.session import get_shuffle_partitions, repartition_by_key
from nearstay.sources.folders import resolve_hadoop_path

OFFSET_TYPE = np.dtype("<u8")
DOCUMENT_TYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?")])

_MANIFEST_SCHEMA = "shard long, name string, id_bytes long, documents long, tokens long"
_TOKENS_PER_BATCH = 2**20


def write_token_files(
    docs: DataFrame, folder: str, encoder: Encoder, shards: int | None = None
) -> None:
    """Tokenize all texts and write them in ascending `doc_id` order to a new folder accessible to all executors.

    Writes at most `shards` shards, by default one per shuffle partition. Duplicate rows are preserved.
    Null ids sort first, and ties are broken by text. A null or empty text is encoded as just the
    end-of-text token. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    path, file_system = resolve_hadoop_path(spark, folder)
    if file_system.exists(path):
        raise FileExistsError(f"{folder} exists already.")
    shard_folder = _resolve_folder_uri(spark, folder)
    file_system.mkdirs(resolve_hadoop_path(spark, f"{folder}/shards")[0])
    shards_df = stored(
        select_texts(docs)
        .repartitionByRange(shards or get_shuffle_partitions(spark), "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            lambda batches: _write_shard(batches, shard_folder, encoder),
            _MANIFEST_SCHEMA,
        )
    )
    manifest = with_running_totals(shards_df, [], ["shard"], ["tokens"])
    manifest.selectExpr(
        *shards_df.columns, "tokens_before AS token_base"
    ).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, corpus-wide `start` offset, `n_tokens` and 32-bit token `ids`."""
    shard_folder = _resolve_folder_uri(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(shard, shard_folder)

    manifest = spark.read.schema(f"{_MANIFEST_SCHEMA}, token_base long").parquet(
        f"{folder}/manifest"
    )
    return repartition_by_key(manifest, "shard").mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def open_array(uri: str, dtype: np.dtype) -> np.ndarray:
    """Load a shard file as an array, memory-mapping local files and reading remote files in full."""
    file_system, path = fs.FileSystem.from_uri(uri)
    is_local = isinstance(file_system, fs.LocalFileSystem)
    with (
        pa.memory_map(path) if is_local else file_system.open_input_file(path)
    ) as source:
        return np.frombuffer(source.read_buffer(), dtype)


def _resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    path, file_system = resolve_hadoop_path(spark, f"{folder}/shards")
    return (
        file_system.makeQualified(path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, encoder: Encoder
) -> Iterator[pa.RecordBatch]:
    """Stream one partition to its shard files and yield its manifest row."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    shard_id = TaskContext.get().partitionId()
    name = f"{shard_id:06d}-{uuid.uuid4().hex}"
    id_bytes = 2 if encoder.greatest_id < 2**16 else 4
    file_system, path = fs.FileSystem.from_uri(folder)
    num_docs = num_tokens = 0
    with ExitStack() as stack:
        id_file, offset_file, document_file = (
            stack.enter_context(
                file_system.open_output_stream(f"{path}/{name}.{extension}")
            )
            for extension in ("bin", "idx", "doc")
        )
        offset_file.write(np.zeros(1, OFFSET_TYPE))
        for block, ids, offsets in encoder.encode(chain([first_batch], batches)):
            doc_ids = block["doc_id"]
            id_file.write(ids.astype(f"<u{id_bytes}"))
            offset_file.write((num_tokens + offsets[1:]).astype(OFFSET_TYPE))
            document_file.write(
                np.rec.fromarrays(
                    [doc_ids.fill_null(0), doc_ids.is_null()], DOCUMENT_TYPE
                ).tobytes()
            )
            num_docs, num_tokens = num_docs + len(block), num_tokens + len(ids)
    yield pa.RecordBatch.from_pylist(
        [
            {
                "shard": shard_id,
                "name": name,
                "id_bytes": id_bytes,
                "documents": num_docs,
                "tokens": num_tokens,
            }
        ]
    )


def _read_shard(shard: dict, folder: str) -> Iterator[pa.RecordBatch]:
    stem = f"{folder}/{shard['name']}"
    ids = open_array(f"{stem}.bin", np.dtype(f"<u{shard['id_bytes']}"))
    offsets = open_array(f"{stem}.idx", OFFSET_TYPE).view("<i8")
    documents = open_array(f"{stem}.doc", DOCUMENT_TYPE)
    if (
        not len(documents) == len(offsets) - 1 == shard["documents"]
        or not len(ids) == offsets[-1] == shard["tokens"]
    ):
        raise ValueError(f"The files of shard {stem} don't match the manifest.")
    batch_boundaries = run_offsets(offsets[:-1] // _TOKENS_PER_BATCH)
    for start, end in zip(batch_boundaries[:-1], batch_boundaries[1:]):
        doc_offsets = offsets[start : end + 1]
        rows = documents[start:end]
        yield pa.record_batch(
            {
                "doc_id": pa.array(rows["doc_id"].copy(), mask=rows["is_null"].copy()),
                "start": shard["token_base"] + doc_offsets[:-1],
                "n_tokens": np.diff(doc_offsets),
                "ids": to_binary(
                    ids[doc_offsets[0] : doc_offsets[-1]].astype(ID_TYPE),
                    doc_offsets - doc_offsets[0],
                ),
            }
        )
