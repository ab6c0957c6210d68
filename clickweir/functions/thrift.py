"""Encode and decode collector records as base64 lines of Thrift binary.

Encoding is plain byte concatenation in the JVM. Decoding must scan length-prefixed fields
sequentially, and is the only ingestion step that runs in Python, using NumPy over Arrow buffers.
"""

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    base64,
    col,
    expr,
    lit,
    octet_length,
    regexp_replace,
    unbase64,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Type bytes of the Thrift binary protocol.
_STOP, _INTEGER, _BYTES, _LIST = 0, 10, 11, 15

_TEXT = StringType()
_WIRE_TYPES = {
    _TEXT: _BYTES,
    BinaryType(): _BYTES,
    LongType(): _INTEGER,
    ArrayType(_TEXT): _LIST,
}

# Collector record fields, keyed by Thrift field ID.
RECORD_FIELDS = {
    100: StructField("ip_address", _TEXT),
    200: StructField("timestamp_ms", LongType()),
    210: StructField("encoding", _TEXT),
    220: StructField("collector", _TEXT),
    300: StructField("user_agent", _TEXT),
    310: StructField("referer_uri", _TEXT),
    320: StructField("request_path", _TEXT),
    330: StructField("querystring", _TEXT),
    340: StructField("body", BinaryType()),
    350: StructField("headers", ArrayType(_TEXT)),
    360: StructField("content_type", _TEXT),
    400: StructField("hostname", _TEXT),
    410: StructField("network_user_id", _TEXT),
    31337: StructField("record_schema", _TEXT),
}
RECORD_TYPE = StructType(list(RECORD_FIELDS.values()))

_EXPECTED_FIELDS = {
    id_: (field.name, _WIRE_TYPES[field.dataType])
    for id_, field in RECORD_FIELDS.items()
}
_RAW_TYPES = {
    _INTEGER: LongType(),
    _BYTES: BinaryType(),
    _LIST: ArrayType(BinaryType()),
}
_RAW_TYPE = StructType(
    [StructField(name, _RAW_TYPES[wire]) for name, wire in _EXPECTED_FIELDS.values()]
)
_TIMESTAMP_LIMIT = 10**13


def encode_record(columns: Collection[str]) -> Column:
    """Serialize a row as a base64 line, using the record fields present in ``columns``.

    Fields are written in ascending ID order, and null fields are omitted.
    """
    encoded_fields = []
    for field_id, (name, wire_type) in _EXPECTED_FIELDS.items():
        if name in columns:
            header = f"X'{wire_type:02X}{field_id:04X}'"
            encoded_fields.append(
                f"coalesce(concat({header}, {_value_sql(name, wire_type)}), X'')"
            )
    record = expr(f"concat({', '.join(encoded_fields)}, X'{_STOP:02X}')")
    return regexp_replace(base64(record), "\r\n", "")


def _value_sql(value: str, wire_type: int) -> str:
    if wire_type == _INTEGER:
        return _big_endian_sql(value, 8)
    if wire_type == _BYTES:
        return f"concat({_big_endian_sql(f'octet_length({value})', 4)}, cast({value} AS binary))"
    header = f"concat(X'{_BYTES:02X}', {_big_endian_sql(f'array_size({value})', 4)})"
    item_sql = _value_sql("coalesce(item, '')", _BYTES)
    return (
        f"aggregate({value}, {header}, (encoded, item) -> concat(encoded, {item_sql}))"
    )


def _big_endian_sql(value: str, width: int) -> str:
    return f"unhex(lpad(hex({value}), {2 * width}, '0'))"


def decode_record(line_col: str) -> Column:
    """Decode base64 lines into structs with strings left as bytes; null unless a line is one complete record."""
    is_base64 = col(line_col).rlike(r"\A[A-Za-z0-9+/]*+={0,2}\z") & (
        octet_length(line_col) % 4 == 0
    )

    @arrow_udf(_RAW_TYPE)
    def decode_collector_line(records: pa.Array) -> pa.Array:
        return _BatchFieldScanner(records).fields()

    return decode_collector_line(
        when(is_base64, unbase64(line_col)).otherwise(lit(b""))
    )


def cast_record(raw_col: str) -> Column:
    """Cast ``decode_record`` output to ``RECORD_TYPE``; null for a missing or invalid timestamp or invalid UTF-8."""
    checks = [
        f"{raw_col}.timestamp_ms >= 0 AND {raw_col}.timestamp_ms < {_TIMESTAMP_LIMIT}"
    ]
    for field in RECORD_TYPE:
        if field.dataType == _TEXT:
            checks.append(f"is_valid_utf8(string({raw_col}.{field.name})) IS NOT FALSE")
        elif isinstance(field.dataType, ArrayType):
            checks.append(
                f"forall({raw_col}.{field.name}, item -> is_valid_utf8(string(item))) IS NOT FALSE"
            )
    return when(expr(" AND ".join(checks)), col(raw_col).cast(RECORD_TYPE))


class _BatchFieldScanner:
    """Vectorized Thrift scanner that advances every record in a batch by one field per iteration."""

    def __init__(self, records: pa.Array) -> None:
        _, offsets, data = (records := records.cast(pa.large_binary())).buffers()
        offsets = np.frombuffer(offsets, np.int64)[records.offset :][: len(records) + 1]
        self._data = np.frombuffer(data or b"\0", np.uint8)
        self._starts = offsets[:-1]
        self._ends = offsets[1:]

    def fields(self) -> pa.StructArray:
        """Decode the known fields of each record, keeping the last value of a repeated field."""
        ids = np.array(list(_EXPECTED_FIELDS))
        wire_types = np.array([wire_type for _, wire_type in _EXPECTED_FIELDS.values()])
        offsets = np.full((len(ids), len(self._ends)), -1)
        is_valid = np.zeros(len(self._ends), bool)
        rows = np.flatnonzero(self._starts < self._ends)
        pos = self._starts[rows]
        while len(rows):
            wire_type, field_id, ends = (
                self._number(pos, 1),
                self._number(pos + 1, 2),
                self._ends[rows],
            )
            is_valid[rows] = (wire_type == _STOP) & (pos + 1 == ends)
            field_idx = np.searchsorted(ids, field_id) % len(ids)
            is_known = (ids[field_idx] == field_id) & (wire_type != _STOP)
            offsets[field_idx[is_known], rows[is_known]] = pos[is_known] + 3
            pos = self._value_ends(wire_type, pos + 3, ends)
            is_active = (pos < ends) & (
                ~is_known | (wire_types[field_idx] == wire_type)
            )
            rows, pos = rows[is_active], pos[is_active]
        columns = [
            self._values(wire_type, pos, is_valid & (pos >= 0))
            for wire_type, pos in zip(wire_types, offsets)
        ]
        return pa.StructArray.from_arrays(
            columns, RECORD_TYPE.names, mask=pa.array(~is_valid)
        )

    def _number(self, pos: np.ndarray, width: int) -> np.ndarray:
        """Read big-endian integers. Widths up to four bytes are unsigned, so negative lengths fail bounds checks."""
        octets = self._data.take(pos[:, None] + np.arange(width), mode="clip").astype(
            np.int64
        )
        return np.bitwise_or.reduce(octets << np.arange(8 * width - 8, -1, -8), axis=1)

    def _value_ends(
        self, wire_type: np.ndarray, pos: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return each value's end offset, which is at or past its limit for malformed values and unknown types."""
        ends = np.select(
            [wire_type == _INTEGER, wire_type == _BYTES],
            [pos + 8, pos + 4 + self._number(pos, 4)],
            limits,
        )
        list_rows = np.flatnonzero(
            (wire_type == _LIST) & (self._number(pos, 1) == _BYTES)
        )
        ends[list_rows] = pos[list_rows] + 5
        for list_idx, _, item_ends in self._items(pos[list_rows], limits[list_rows]):
            ends[list_rows[list_idx]] = item_ends
        return ends

    def _items(
        self, pos: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """For each item position, yield the indices of the lists with that item, and its start and end offsets."""
        list_idx = np.arange(len(pos))
        remaining = self._number(pos + 1, 4)
        pos = pos + 5
        while (has_more := (remaining > 0) & (pos < limits[list_idx])).any():
            list_idx = list_idx[has_more]
            remaining = remaining[has_more] - 1
            starts = pos[has_more] + 4
            pos = starts + self._number(starts - 4, 4)
            yield list_idx, starts, pos

    def _values(
        self, wire_type: int, pos: np.ndarray, is_present: np.ndarray
    ) -> pa.Array:
        pos = pos[is_present]
        if wire_type == _INTEGER:
            values = pa.array(self._number(pos, 8))
        elif wire_type == _BYTES:
            values = self._slices(pos + 4)
        else:
            starts = [
                starts for _, starts, _ in self._items(pos, self._ends[is_present])
            ]
            items = self._slices(np.sort(np.concatenate([pos[:0], *starts])))
            values = pa.ListArray.from_arrays(
                np.append(0, np.cumsum(self._number(pos + 1, 4))), items
            )
        return values.take(pa.array(np.cumsum(is_present) - 1, mask=~is_present))

    def _slices(self, starts: np.ndarray) -> pa.Array:
        """Read the byte strings at ascending offsets, each of which points just past its length prefix."""
        bounds = np.append(
            np.column_stack([starts, starts + self._number(starts - 4, 4)]),
            len(self._data),
        )
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self._data)]
        with_gaps = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
        return with_gaps.take(np.arange(0, len(with_gaps), 2)).cast(pa.binary())
