"""Sorted arrays in files on the cluster's shared storage, memory-mapped by the tasks that read them."""

from __future__ import annotations

import tempfile
import uuid

import numpy as np
import pyarrow.fs as pafs

# A 64-bit key belongs to a shard by its top bits, so the shards in order are one sorted array.
_PREFIX_BITS = np.uint64(12)
MAX_SHARDS = 1 << 12


def shard_of(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """The shard of each key, from 0 to ``n_shards - 1``; never falling as keys grow."""
    return ((keys >> (np.uint64(64) - _PREFIX_BITS)).astype(np.int64) * n_shards) >> int(_PREFIX_BITS)


def _open(uri: str) -> tuple[pafs.FileSystem, str]:
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    return pafs.FileSystem.from_uri(uri)


def write_array(folder: str, name: str, values: np.ndarray) -> None:
    """Store an array as ``name`` under ``folder``. The file appears complete or not at all, so a task that
    runs twice leaves the same file."""
    system, path = _open(folder)
    system.create_dir(path, recursive=True)
    draft = f"{path}/.{name}-{uuid.uuid4().hex}"
    with system.open_output_stream(draft) as out:
        out.write(np.ascontiguousarray(values).data if len(values) else b"")
    system.move(draft, f"{path}/{name}")


def map_array(folder: str, name: str, dtype: str) -> np.ndarray:
    """Map a stored array into memory. From remote storage it is first copied to an unnamed local file."""
    system, path = _open(folder)
    path = f"{path}/{name}"
    if not system.get_file_info(path).size:
        return np.zeros(0, dtype)
    if isinstance(system, pafs.LocalFileSystem):
        return np.memmap(path, dtype, mode="r")
    with system.open_input_stream(path) as source, tempfile.TemporaryFile() as local:
        while block := source.read(1 << 24):
            local.write(block)
        local.flush()
        return np.memmap(local, dtype, mode="r")


class ShardedTable:
    """Columns stored next to sorted keys, one file per shard and column."""

    def __init__(self, folder: str, name: str, n_shards: int, columns: dict[str, str]) -> None:
        self._n_shards = n_shards
        self._keys = [map_array(folder, f"{name}-{s}.keys", "<u8") for s in range(n_shards)]
        self._values = {c: [map_array(folder, f"{name}-{s}.{c}", t) for s in range(n_shards)]
                        for c, t in columns.items()}
        self._types = columns

    def lookup(self, keys: np.ndarray) -> dict[str, np.ndarray]:
        """The columns' values for each of some sorted keys; zero where a key is not stored."""
        found = {c: np.zeros(len(keys), t) for c, t in self._types.items()}
        cuts = np.searchsorted(shard_of(keys, self._n_shards), np.arange(self._n_shards + 1))
        for s, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            stored = self._keys[s]
            if a == b or not len(stored):
                continue
            at = np.minimum(np.searchsorted(stored, keys[a:b]), len(stored) - 1)
            hit = stored[at] == keys[a:b]
            for column, values in found.items():
                values[a:b][hit] = self._values[column][s][at[hit]]
        return found


def write_table(folder: str, name: str, shard: int, keys: np.ndarray, columns: dict[str, np.ndarray]) -> None:
    """Store one shard of a :class:`ShardedTable`; ``keys`` are sorted."""
    for column, values in columns.items():
        write_array(folder, f"{name}-{shard}.{column}", values)
    write_array(folder, f"{name}-{shard}.keys", keys.astype("<u8"))
