"""Join keys and size-aware join strategies that are safe at any scale."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, xxhash64

from clickweir.operators.hot_keys import salted_join
from clickweir.sources.scratch import materialize

BROADCAST_BYTES = 64 * 2**20
_ROW_OVERHEAD_BYTES = 48


def row_key(id_column: str, text_column: str) -> Column:
    """Build a compact, non-null join key that distinguishes documents with the same id but different text."""
    return struct(xxhash64(id_column).alias("id"), xxhash64(text_column).alias("text"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a join input and broadcast it if it fits in ``BROADCAST_BYTES``; larger inputs are shuffled."""
    table = materialize(df)
    return broadcast(table) if _is_small(table) else table


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table for joins whose keys may be heavily skewed."""

    table: DataFrame
    key: str
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "Lookup":
        """Materialize ``df`` and record whether it is small enough to broadcast."""
        table = materialize(df)
        return cls(table, key, _is_small(table))

    def matched(self, df: DataFrame, salt_by: str) -> DataFrame:
        """Inner join with the table: broadcast up to ``BROADCAST_BYTES``, else salt by a high-cardinality column."""
        if self.is_small:
            return df.join(broadcast(self.table), self.key)
        return salted_join(materialize(df), self.table, self.key, salt_by, how="inner")


def _is_small(table: DataFrame) -> bool:
    row_bytes = octet_length(struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    (estimated_bytes,) = table.select(F.sum(row_bytes)).first()
    return (estimated_bytes or 0) <= BROADCAST_BYTES
