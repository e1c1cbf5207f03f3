"""Read and write token shards in the Zstandard seekable format, with random access to individual documents.

Each shard contains, in order:

- one independent frame per document, holding its token ids as little-endian unsigned integers of 2 or 4 bytes;
- a skippable frame with the token id width and the document ids, as JSON;
- the seek table: each frame's compressed size, decompressed size and the low 32 bits of its content's XXH64.

`zstd -d` decompresses a shard to raw token ids. A Parquet manifest is stored alongside the shards. Each task attempt
uses unique file names and only shards in the manifest are read, so orphaned files from a lost executor are ignored.
"""

from __future__ import annotations

import json
import os
import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    spark_partition_id,
    xxhash64,
)

from gridlens.llm.batches import lengths_to_offsets, limit_arrow_batch_size
from gridlens.llm.expressions import text_or_empty
from gridlens.llm.tables import persist_to_scratch, exclusive_prefix_sums
from gridlens.llm.tokens import ID_TYPE, shared_encoder

# Magic numbers, footer and entry layout of the Zstandard seekable format.
_CATALOG_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER, _HEADER_BYTES = "<II", 8
_FOOTER, _FOOTER_BYTES = "<IBI", 9
_SEEK_ENTRY_DTYPE = np.dtype(
    [("size", "<u4"), ("content_size", "<u4"), ("checksum", "<u4")]
)

_SHARD_SCHEMA = (
    "task int, file string, tokens_before long, n_tokens long, doc_ids array<long>"
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
_FRAMES_PER_BATCH = 512
_FRAMES_PER_SHARD = 1 << 18


class CorruptShardError(ValueError):
    """Raised when a shard fails an integrity check."""


def write_token_frames(
    docs: DataFrame,
    output_dir: str,
    tokenizer_file: str | None = None,
    eos_id: int = 0,
    shard_tokens: int = 1 << 27,
) -> DataFrame:
    """Tokenize each text, append `eos_id` and write the token ids to a new `output_dir` in `doc_id` order.

    Returns the manifest, with each shard's `file`, `start` (global token offset), `n_tokens` and `doc_ids`. A shard
    is closed once it reaches `shard_tokens` tokens, and documents are never split. A null or empty text is encoded
    as just `eos_id`. Null `doc_id`s sort first; rows with duplicate ids are all written, ordered by text hash.
    Empty input produces an empty manifest. `output_dir` must be an absolute path or a URI that Spark and pyarrow
    can access from every executor.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    get_encoder = shared_encoder(spark, tokenizer_file)
    root_uri = _resolve_uri(spark, output_dir)

    def encode_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        for batch in batches:
            encoder = get_encoder()
            token_ids, offsets = encoder.encode(batch["text"], eos_id)
            token_ids = token_ids.astype(
                "<u2" if max(encoder.id_count - 1, eos_id) < 1 << 16 else "<u4"
            )
            yield from zip(
                batch["doc_id"].to_pylist(),
                (token_ids[start:end] for start, end in pairwise(offsets)),
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        tokens_written = 0
        documents = encode_documents(batches)
        for shard_idx, first_doc in enumerate(documents):
            file = (
                f"shards/{partition_id:06d}-{shard_idx:04d}-{uuid.uuid4().hex[:12]}.zst"
            )
            doc_ids, n_tokens = _write_shard(
                f"{root_uri}/{file}", chain([first_doc], documents), shard_tokens
            )
            columns = [
                pa.array([partition_id], pa.int32()),
                [file],
                [tokens_written],
                [n_tokens],
            ]
            columns.append(pa.array([doc_ids], pa.list_(pa.int64())))
            yield pa.record_batch(
                columns, names=["task", "file", "tokens_before", "n_tokens", "doc_ids"]
            )
            tokens_written += n_tokens

    # Include the text hash and source partition in the sort key to spread a skewed doc_id across tasks.
    sort_keys = ["doc_id", "text_hash", "origin"]
    text_df = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    text_df = text_df.withColumns(
        {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
    )
    sorted_df = text_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = persist_to_scratch(
        sorted_df.mapInArrow(write_partition, _SHARD_SCHEMA), "shards"
    )
    start = (col("before") + col("tokens_before")).alias("start")
    manifest = shards.join(exclusive_prefix_sums(shards, "task", "n_tokens"), "task")
    manifest.select("file", start, "n_tokens", "doc_ids").write.parquet(
        f"{output_dir}/manifest"
    )
    return spark.read.parquet(f"{output_dir}/manifest")


def read_token_frames(
    spark: SparkSession, input_dir: str, doc_ids_df: DataFrame | None = None
) -> DataFrame:
    """Read all documents, or fetch and decompress only the frames for the `doc_id`s in `doc_ids_df`.

    Returns `doc_id`, `start` (global token offset), `n_tokens` and `ids` (token ids as little-endian
    unsigned 32-bit integers). Requested ids are deduplicated and unknown ids are ignored.
    A frame checksum mismatch raises `CorruptShardError`.
    """
    shards = spark.read.parquet(f"{input_dir}/manifest")
    root_uri = _resolve_uri(spark, input_dir)
    if doc_ids_df is None:
        requests = shards.select(
            "file", "start", lit(None).cast("array<int>").alias("frames")
        )
    else:
        frames_df = shards.select(
            "file", "start", posexplode("doc_ids").alias("frame", "listed_id")
        )
        matched_df = frames_df.join(
            doc_ids_df.select("doc_id").distinct(),
            col("listed_id").eqNullSafe(col("doc_id")),
            "semi",
        )
        requests = matched_df.groupBy("file", "start").agg(
            sort_array(collect_list("frame")).alias("frames")
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for request in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_shard(
                f"{root_uri}/{request['file']}", request["start"], request["frames"]
            )

    # A small request row can expand to a whole shard, so Spark must not coalesce these partitions by size.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    repartitioned_df = requests.repartition(max(1, min(n_partitions, shards.count())))
    return repartitioned_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _resolve_uri(spark: SparkSession, path: str) -> str:
    """Qualify a bare path with Spark's default filesystem, since pyarrow would otherwise treat it as local."""
    if ":/" in path:
        return path
    default_fs = urlsplit(
        spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
    )
    return f"{default_fs.scheme}://{default_fs.netloc}{quote(os.path.abspath(path))}"


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER, magic, len(content)) + content


def _write_shard(
    uri: str, documents: Iterable[tuple[int | None, np.ndarray]], shard_tokens: int
) -> tuple[list[int | None], int]:
    """Write documents until the shard is full, and return their document ids and total token count."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
    doc_ids, entries, n_tokens = [], [], 0
    with filesystem.open_output_stream(path, compression=None) as shard:
        for doc_id, token_ids in documents:
            content = token_ids.tobytes()
            entries.append(
                (
                    shard.write(compressor.compress(content)),
                    len(content),
                    _checksum(content),
                )
            )
            doc_ids.append(doc_id)
            n_tokens += len(token_ids)
            if n_tokens >= shard_tokens or len(doc_ids) == _FRAMES_PER_SHARD:
                break
        catalog = json.dumps(
            {"id_bytes": token_ids.itemsize, "doc_ids": doc_ids}, separators=(",", ":")
        ).encode()
        entries.append(
            (
                shard.write(_pack_skippable_frame(_CATALOG_MAGIC, catalog)),
                0,
                _checksum(b""),
            )
        )
        footer = struct.pack(_FOOTER, len(entries), _CHECKSUM_FLAG, _FOOTER_MAGIC)
        shard.write(
            _pack_skippable_frame(
                _SEEK_TABLE_MAGIC,
                np.array(entries, _SEEK_ENTRY_DTYPE).tobytes() + footer,
            )
        )
    return doc_ids, n_tokens


def _read_seek_table(shard: pa.NativeFile, uri: str) -> np.ndarray:
    end = shard.size() - _FOOTER_BYTES
    count, descriptor, magic = (
        struct.unpack(_FOOTER, shard.read_at(_FOOTER_BYTES, end))
        if end >= 0
        else (0, 0, 0)
    )
    if (
        magic != _FOOTER_MAGIC
        or descriptor != _CHECKSUM_FLAG
        or count * _SEEK_ENTRY_DTYPE.itemsize > end
    ):
        raise CorruptShardError(f"{uri} does not end in a seek table")
    return np.frombuffer(
        shard.read_at(
            count * _SEEK_ENTRY_DTYPE.itemsize, end - count * _SEEK_ENTRY_DTYPE.itemsize
        ),
        _SEEK_ENTRY_DTYPE,
    )


def _read_shard(
    uri: str, shard_start: int, frame_indices: list[int] | None
) -> Iterator[pa.RecordBatch]:
    filesystem, path = fs.FileSystem.from_uri(uri)
    decompressor = zstandard.ZstdDecompressor()
    with filesystem.open_input_file(path) as shard:
        seek_table = _read_seek_table(shard, uri)
        offsets = lengths_to_offsets(seek_table["size"]).tolist()

        def read_frames(first: int, last: int) -> list[bytes]:
            buffer = shard.read_at(offsets[last + 1] - offsets[first], offsets[first])
            return [
                buffer[a - offsets[first] : b - offsets[first]]
                for a, b in pairwise(offsets[first : last + 2])
            ]

        def decode_frame(frame_idx: int, compressed: bytes) -> dict:
            try:
                content = decompressor.decompress(compressed)
            except zstandard.ZstdError as error:
                raise CorruptShardError(
                    f"frame {frame_idx} of {uri} is damaged"
                ) from error
            if _checksum(content) != seek_table["checksum"][frame_idx]:
                raise CorruptShardError(
                    f"frame {frame_idx} of {uri} does not match its checksum"
                )
            token_ids = np.frombuffer(content, f"<u{id_bytes}").astype(ID_TYPE)
            return {
                "doc_id": doc_ids[frame_idx],
                "start": starts[frame_idx],
                "n_tokens": len(token_ids),
                "ids": token_ids.tobytes(),
            }

        catalog = json.loads(
            read_frames(len(seek_table) - 1, len(seek_table) - 1)[0][_HEADER_BYTES:]
        )
        id_bytes = catalog["id_bytes"]
        doc_ids = catalog["doc_ids"]
        starts = (
            shard_start + lengths_to_offsets(seek_table["content_size"]) // id_bytes
        ).tolist()
        requested = (
            np.arange(len(doc_ids))
            if frame_indices is None
            else np.array(frame_indices)
        )
        for batch_start in range(0, len(requested), _FRAMES_PER_BATCH):
            batch = requested[batch_start : batch_start + _FRAMES_PER_BATCH]
            runs = [
                run.tolist()
                for run in np.split(batch, np.flatnonzero(np.diff(batch) > 1) + 1)
            ]
            rows = [
                decode_frame(*frame)
                for run in runs
                for frame in zip(run, read_frames(run[0], run[-1]))
            ]
            yield pa.RecordBatch.from_pylist(rows, _DOCUMENT_SCHEMA)
