"""Token store file format, with key lookups from any Python process.

``manifest.json``  lists the files below, in order. It is written last, so it marks the store as
                   complete, and files left by failed or duplicate task attempts are never read.
``shards/*.bin``   contiguous raw little-endian token ids, suitable for memory mapping.
``index/*.mph``    one file per key bucket: the byte length of a minimal perfect hash function, the
                   serialized function, and then one ``INDEX_ENTRY_DTYPE`` record per slot.
``keys``           a Parquet table of all keys, since the index does not store them.
"""

import json
import uuid
import zlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import lru_cache
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from cohortwise.llm.perfect_hash import PerfectHash, compute_signatures

MANIFEST = "manifest.json"

# Offsets and lengths are in tokens. The fingerprint rejects other keys that hash to the same slot.
INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("length", "<i4")]
)


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def _open_input_file(uri: str) -> pa.NativeFile:
    fs, path = _resolve_uri(uri)
    return fs.open_input_file(path)


@contextmanager
def new_file(
    store: str, folder: str, suffix: str
) -> Iterator[tuple[str, pa.NativeFile]]:
    """Create a file unique to this task attempt and yield its relative path and output stream."""
    fs, path = _resolve_uri(store)
    relative_path = f"{folder}/{uuid.uuid4().hex}{suffix}"
    fs.create_dir(f"{path}/{folder}")
    with fs.open_output_stream(f"{path}/{relative_path}") as stream:
        yield relative_path, stream


def write_bucket(
    store: str, keys: Sequence[str], locations: dict[str, np.ndarray]
) -> str:
    """Write an index of each key's ``shard``, ``offset`` and ``length``; return its relative path."""
    signatures = compute_signatures(keys)
    perfect_hash = PerfectHash.build(signatures)
    entries = np.empty(len(keys), INDEX_ENTRY_DTYPE)
    slots = perfect_hash.slots(signatures)
    for field, values in {"fingerprint": signatures[:, 1], **locations}.items():
        entries[field][slots] = values
    header = perfect_hash.to_bytes()
    with new_file(store, "index", ".mph") as (relative_path, stream):
        stream.write(len(header).to_bytes(8, "little") + header + entries.tobytes())
    return relative_path


@lru_cache(maxsize=256)
def _load_perfect_hash(uri: str) -> tuple[PerfectHash, int]:
    """Load the hash function and the entries' byte offset. Safe to cache: files are immutable."""
    with _open_input_file(uri) as file:
        header_size = int.from_bytes(file.read(8), "little")
        return PerfectHash.from_bytes(file.read(header_size)), 8 + header_size


class TokenStore:
    """Reader for a completed store at a URI or absolute path. Does not require a Spark session."""

    def __init__(self, uri: str):
        self.uri = uri
        with _open_input_file(f"{uri}/{MANIFEST}") as file:
            manifest = json.loads(file.read())
        self.id_type = np.dtype(manifest["id_type"])
        self.shards = [shard["file"] for shard in manifest["shards"]]
        self.shard_starts = np.array(
            [shard["start"] for shard in manifest["shards"]], np.int64
        )
        self.buckets = manifest["buckets"]

    def locate(self, bucket: int, keys: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``keys`` found in the bucket, along with their entries."""
        empty_result = np.empty(0, np.int64), np.empty(0, INDEX_ENTRY_DTYPE)
        if self.buckets[bucket] is None:
            return empty_result
        uri = f"{self.uri}/{self.buckets[bucket]}"
        signatures = compute_signatures(keys)
        perfect_hash, entries_offset = _load_perfect_hash(uri)
        slots = perfect_hash.slots(signatures)
        candidates = np.flatnonzero(slots >= 0)
        if not len(candidates):
            return empty_result
        min_slot = slots[candidates].min()
        max_slot = slots.max()
        with _open_input_file(uri) as file:
            buffer = file.read_at(
                (max_slot - min_slot + 1) * INDEX_ENTRY_DTYPE.itemsize,
                entries_offset + min_slot * INDEX_ENTRY_DTYPE.itemsize,
            )
        entries = np.frombuffer(buffer, INDEX_ENTRY_DTYPE)[slots[candidates] - min_slot]
        is_match = entries["fingerprint"] == signatures[candidates, 1]
        return candidates[is_match], entries[is_match]

    def read(self, shard: int, offset: int, length: int) -> np.ndarray:
        """Read ``length`` token ids from a shard, starting at ``offset``."""
        itemsize = self.id_type.itemsize
        with _open_input_file(f"{self.uri}/{self.shards[shard]}") as file:
            return np.frombuffer(
                file.read_at(length * itemsize, offset * itemsize), self.id_type
            )

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None, in O(1): one index read and one shard read."""
        key = f"{'' if doc_id is None else doc_id}/{copy}"
        _, entries = self.locate(zlib.crc32(key.encode()) % len(self.buckets), [key])
        locations = entries[["shard", "offset", "length"]].tolist()
        return self.read(*locations[0]) if locations else None
