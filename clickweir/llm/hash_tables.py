"""Read-only tables mapping 64-bit hashes to integer rows, stored as sorted arrays that workers memory-map.

Each shard is one Arrow file. The leading bits of a hash index a directory of buckets with about twenty entries
each, so only the subsequent bits need to be stored. Value rows are dictionary-encoded.
"""

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from clickweir.llm.arrays import find_run_starts
from clickweir.sources.file_tasks import Folder
from clickweir.sources.storage import make_folder

_BUCKET_SIZE_BITS = 5
_MOUNTED = "file:"


def distribute_for_mmap(spark: SparkSession, folder: str) -> None:
    """Distribute a folder via SparkFiles so workers can memory-map it. Mounted folders are read in place."""
    if not folder.startswith(_MOUNTED):
        make_folder(spark, folder)
        spark.sparkContext.addFile(folder, recursive=True)


def _resolve_mmap_path(folder: str) -> str:
    return (
        folder.removeprefix(_MOUNTED)
        if folder.startswith(_MOUNTED)
        else SparkFiles.get(folder.split("/")[-1])
    )


@dataclass(frozen=True)
class HashTable:
    """A lookup table with ``width`` integers per hash, stored as ``shards`` files in a shared folder.

    Unless ``whole_hashes`` is set, it uses about six bytes per entry and has a false-positive rate below
    1e-8. Only shards listed in ``empty_shards`` may lack a file, so a missing file raises an error instead of
    silently producing wrong results.
    """

    folder: str
    shards: int
    width: int
    whole_hashes: bool = False
    empty_shards: Sequence[int] = ()

    @classmethod
    def new(
        cls,
        parent: str,
        label: str,
        shards: int,
        width: int,
        whole_hashes: bool = False,
    ) -> "HashTable":
        """Create an unwritten table. Its folder name is unique because SparkFiles resolves folders by name."""
        return cls(f"{parent}/{label}-{uuid.uuid4().hex}", shards, width, whole_hashes)

    def with_written(self, shards: Iterable[int]) -> "HashTable":
        """Return the finalized table, marking every shard not in ``shards`` as empty."""
        return replace(self, empty_shards=sorted(set(range(self.shards)) - set(shards)))

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the shard id for each hash."""
        return ((hashes & 0xFFFFFFFF) % self.shards).astype(
            np.min_scalar_type(self.shards)
        )

    def write_shard(
        self, shard: int, hashes: np.ndarray, columns: list[np.ndarray]
    ) -> None:
        """Write ascending, distinct hashes and their values. The write is atomic and safe to retry."""
        value_type = np.min_scalar_type(max(column.max() for column in columns))
        rows = np.stack([column.astype(value_type) for column in columns], axis=1)
        row_bytes = pa.Array.from_buffers(
            pa.binary(rows[0].nbytes), len(rows), [None, pa.py_buffer(rows)]
        )
        encoded = row_bytes.dictionary_encode()
        bucket_bits = max(1, len(hashes).bit_length() - _BUCKET_SIZE_BITS)
        buckets, keys = self._split(hashes, bucket_bits)
        arrays = {
            "directory": np.searchsorted(
                buckets, np.arange(2**bucket_bits + 1)
            ).astype(np.int32),
            "keys": keys,
            "codes": encoded.indices.to_numpy().astype(
                np.min_scalar_type(len(encoded.dictionary))
            ),
            "values": np.frombuffer(
                encoded.dictionary.buffers()[1],
                value_type,
                len(encoded.dictionary) * self.width,
            ),
        }
        batch = pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(a)], a)
                for name, a in arrays.items()
            }
        )
        folder = Folder.open(self.folder)
        temp_path = folder.writable_path(f".{uuid.uuid4().hex}")
        with folder.file_system.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write(batch)
        folder.file_system.move(temp_path, folder.path(f"{shard}.arrow"))

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value row for each hash, or a row of zeros if the hash is missing."""
        shards = self.shard_of(hashes)
        order = np.argsort(shards, kind="stable")
        result = np.zeros((len(hashes), self.width), np.int64)
        for indices in np.split(order, find_run_starts(shards[order]))[1:]:
            if (shard := int(shards[indices[0]])) not in self.empty_shards:
                directory, keys, codes, values = self._mapped(shard)
                buckets, query_keys = self._split(
                    hashes[indices], (len(directory) - 1).bit_length() - 1
                )
                pos = directory[buckets]
                last_pos = directory[1:][buckets] - 1
                has_entries = pos <= last_pos
                for power in reversed(range(int((last_pos - pos).max()).bit_length())):
                    step = np.minimum(last_pos - pos, 1 << power)
                    pos += step * (keys.take(pos + step) <= query_keys)
                is_present = has_entries & (keys.take(pos, mode="clip") == query_keys)
                result[indices[is_present]] = values.reshape(-1, self.width).take(
                    codes[pos[is_present]], axis=0
                )
        return result

    def _split(
        self, hashes: np.ndarray, bucket_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (
            hashes
            if self.whole_hashes
            else (hashes >> (32 - bucket_bits)).astype(np.uint32)
        )
        return (hashes >> (64 - bucket_bits)).astype(np.int64), keys

    @cached_property
    def _maps(self) -> dict[int, list[np.ndarray]]:
        return {}

    def _mapped(self, shard: int) -> list[np.ndarray]:
        if shard not in self._maps:
            with pa.memory_map(
                f"{_resolve_mmap_path(self.folder)}/{shard}.arrow"
            ) as file:
                batch = pa.ipc.open_file(file).get_batch(0)
            self._maps[shard] = [column.values.to_numpy() for column in batch.columns]
        return self._maps[shard]
