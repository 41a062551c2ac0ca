"""Encode documents into shards of raw token ids with a perfect hash index, and read them back.

Documents are keyed by ``doc_id`` and ``copy``, a zero-based row number within each id, so all
upsampled copies are stored. See ``token_files`` for the format. Executors read and write the files
through Arrow, so the directory must be on a file system accessible to both Spark and Arrow.
"""

import json
import math
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortwise.llm import token_files
from cohortwise.llm.arrays import lengths_to_offsets
from cohortwise.llm.encoding import Encoder, worker_encoder
from cohortwise.llm.tasks import (
    Batches,
    Columns,
    iter_groups,
    map_batches,
    iter_text_chunks,
)
from cohortwise.llm.token_files import TokenStore
from cohortwise.operators.skew import lookup_join, get_shuffle_partitions, spread_out
from cohortwise.sources.folders import Folder
from cohortwise.sources.scratch import workspace

KEYS_PER_BUCKET = 2**17

_ENCODE_CHUNK_BYTES = 2**22

# Read block size in tokens. Documents starting in the same block of a shard share a single read.
_TOKENS_PER_READ = 2**20

_LOCATION_SCHEMA = (
    "doc_id bigint, part int, file string, row bigint, offset bigint, length int"
)


def _write_shard(
    store: str, definition: str, id_type: str, end_id: int, batches: Batches
) -> Iterator[Columns]:
    """Stream a partition's tokenized texts into one shard and yield each document's location."""
    chunks = iter(iter_text_chunks(batches, _ENCODE_CHUNK_BYTES))
    first_chunk = next(chunks, None)
    if first_chunk is None:
        return
    encoder = worker_encoder(definition)
    rows_written = 0
    tokens_written = 0
    with token_files.new_file(store, "shards", ".bin") as (shard_file, stream):
        for chunk in chain([first_chunk], chunks):
            token_ids, offsets = encoder.encode(chunk["text"])
            stream.write(np.insert(token_ids.astype(id_type), offsets[1:], end_id))
            offsets = offsets + np.arange(len(offsets))
            yield {
                "doc_id": chunk["doc_id"],
                "part": np.full(len(chunk), TaskContext.get().partitionId()),
                "file": [shard_file] * len(chunk),
                "row": rows_written + np.arange(len(chunk)),
                "offset": tokens_written + offsets[:-1],
                "length": np.diff(offsets),
            }
            rows_written, tokens_written = (
                rows_written + len(chunk),
                tokens_written + offsets[-1],
            )


def _range_partition_by_id(documents: DataFrame) -> DataFrame:
    """Range-partition and sort by id. Even identical rows can be split across partitions."""
    sort_keys = ["doc_id", "text_hash", "origin"]
    texts = documents.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
        F.spark_partition_id().alias("origin"),
        "text",
    )
    partitioned = texts.repartitionByRange(get_shuffle_partitions(texts), *sort_keys)
    return partitioned.sortWithinPartitions(*sort_keys).select("doc_id", "text")


def _compute_shard_offsets(locations: DataFrame) -> DataFrame:
    """Return the shard number and global token and row offsets for each non-empty partition."""
    window = Window.orderBy("part")
    totals = F.sum("length").alias("ids"), F.count("*").alias("n")
    shard_sizes = locations.groupBy("part", "file").agg(*totals)
    return shard_sizes.select(
        "part",
        "file",
        (F.row_number().over(window) - 1).alias("shard"),
        (F.sum("ids").over(window) - F.col("ids")).alias("start"),
        (F.sum("n").over(window) - F.col("n")).alias("rows_before"),
    )


def _doc_id_as_string() -> Column:
    return F.coalesce(F.col("doc_id").cast("string"), F.lit(""))


def _entries(locations: DataFrame, shards: DataFrame) -> DataFrame:
    """Add ``shard`` and ``copy``. An id's rows are contiguous, so ``copy`` is row minus first row."""
    numbered = locations.join(F.broadcast(shards), ["part", "file"]).withColumns(
        {"id": _doc_id_as_string(), "row": F.col("row") + F.col("rows_before")}
    )
    first_rows = numbered.groupBy("id").agg(F.min("row").alias("first"))
    copy_index = (F.col("row") - F.col("first")).alias("copy")
    return lookup_join(numbered, first_rows, "id").select(
        "doc_id", copy_index, "shard", "offset", "length"
    )


def _partition_by_bucket(df: DataFrame, n_buckets: int) -> DataFrame:
    """Add ``key`` and ``bucket`` as in ``TokenStore.get``, then repartition and sort by bucket."""
    key = F.concat_ws("/", _doc_id_as_string(), "copy")
    bucketed = df.withColumns({"key": key, "bucket": F.crc32(key) % n_buckets})
    return bucketed.repartition("bucket").sortWithinPartitions("bucket")


def _write_buckets(store: str, batches: Batches) -> Iterator[Columns]:
    for bucket, bucket_batches in iter_groups(batches, "bucket"):
        entries = pa.concat_batches(list(bucket_batches))
        locations = {
            name: entries[name].to_numpy() for name in ("shard", "offset", "length")
        }
        index_file = token_files.write_bucket(
            store, entries["key"].to_pylist(), locations
        )
        yield {"bucket": [bucket], "file": [index_file]}


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 0,
    bucket_keys: int = KEYS_PER_BUCKET,
) -> TokenStore:
    """Tokenize each ``text``, append ``end_id``, and write a new store in ``doc_id`` order.

    ``tokenizer_path`` points to a ``tokenizers`` file on the submitting machine. Token ids use
    16 bits if they all fit, otherwise 32. Each index file holds up to roughly ``bucket_keys`` keys.

    Null or empty text is stored as just ``end_id``. Null ids sort first. Rows with duplicate ids
    are all stored, in an arbitrary but deterministic order. Empty input produces an empty store.
    Other columns are ignored. Only file metadata is collected to the driver.
    """
    spark = documents.sparkSession
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    id_type = "<u2" if max(Encoder(definition).highest_id, end_id) < 2**16 else "<u4"
    write_shard = partial(_write_shard, folder.uri(), definition, id_type, end_id)

    with workspace(spark, "token-places") as scratch:
        locations = scratch.table(
            map_batches(
                _range_partition_by_id(documents), write_shard, _LOCATION_SCHEMA
            )
        )
        shards = scratch.table(_compute_shard_offsets(locations))
        entries = scratch.table(_entries(locations, shards))
        entries.select("doc_id", "copy").write.parquet((folder / "keys").path)
        n_buckets = max(
            math.ceil(entries.count() / bucket_keys), get_shuffle_partitions(entries)
        )
        write_index = partial(_write_buckets, folder.uri())
        written_buckets = map_batches(
            _partition_by_bucket(entries, n_buckets),
            write_index,
            "bucket int, file string",
        )
        index_files = dict(written_buckets.collect())
        shard_files = sorted(shards.select("start", "file").collect())

    manifest = {
        "id_type": id_type,
        "end_id": end_id,
        "shards": [shard.asDict() for shard in shard_files],
        "buckets": [index_files.get(bucket) for bucket in range(n_buckets)],
    }
    (folder / token_files.MANIFEST).write_bytes(json.dumps(manifest, indent=1).encode())
    return TokenStore(folder.uri())


def _lookup_keys(store: TokenStore, batches: Batches) -> Iterator[Columns]:
    for bucket, bucket_batches in iter_groups(batches, "bucket"):
        for batch in bucket_batches:
            matched_indices, entries = store.locate(bucket, batch["key"].to_pylist())
            yield {
                **{
                    name: batch[name].take(matched_indices)
                    for name in ("doc_id", "copy")
                },
                **{name: entries[name] for name in ("shard", "offset", "length")},
            }


def _fetch_tokens(
    store: TokenStore, packed: bool, batches: Batches
) -> Iterator[Columns]:
    for _, block_batches in iter_groups(batches, "stretch"):
        for batch in block_batches:
            shard = batch["shard"][0].as_py()
            offsets = batch["offset"].to_numpy()
            starts, lengths = offsets - offsets[0], batch["length"].to_numpy()
            block = store.read(shard, offsets[0], starts[-1] + lengths[-1])
            doc_tokens = [
                block[start:end] for start, end in zip(starts, starts + lengths)
            ]
            token_ids = np.concatenate(doc_tokens, dtype="<u4")
            output_offsets = lengths_to_offsets(lengths)
            if packed:
                buffers = [
                    None,
                    pa.py_buffer(output_offsets * token_ids.itemsize),
                    pa.py_buffer(token_ids),
                ]
                payloads = pa.Array.from_buffers(pa.large_binary(), len(batch), buffers)
            else:
                payloads = pa.ListArray.from_arrays(output_offsets, token_ids)
            yield {
                "doc_id": batch["doc_id"],
                "copy": batch["copy"],
                "start": store.shard_starts[shard] + offsets,
                "n_tokens": lengths,
                "ids": payloads,
            }


def read_token_store(
    spark: SparkSession, path: str, keys: DataFrame | None = None, packed: bool = False
) -> DataFrame:
    """Look up ``keys`` (``doc_id`` and ``copy``; all by default) and read their token ids.

    Returns ``doc_id``, ``copy``, ``start`` (the document's global token offset), ``n_tokens`` and
    ``ids``: an array or, if ``packed``, little-endian unsigned 32-bit integers as bytes. Keys not
    found in the store are omitted.
    """
    folder = Folder(spark, path)
    store = TokenStore(folder.uri())
    if keys is None:
        keys = spark.read.parquet((folder / "keys").path)
    key_schema = "doc_id bigint, copy bigint"
    locations = map_batches(
        _partition_by_bucket(keys.select("doc_id", "copy"), len(store.buckets)),
        partial(_lookup_keys, store),
        f"{key_schema}, shard int, offset bigint, length int",
    )
    block_id = F.shiftleft(F.col("shard").cast("long"), 32) + F.floor(
        F.col("offset") / _TOKENS_PER_READ
    )
    partitioned = spread_out(locations.withColumn("stretch", block_id), ["stretch"])
    return map_batches(
        partitioned.sortWithinPartitions("stretch", "offset"),
        partial(_fetch_tokens, store, packed),
        f"{key_schema}, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}",
    )
