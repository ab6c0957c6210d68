"""Test exporting collector records to text files."""

import gzip

from clickweir.queries import collector
from tests.samples import body, event, message, write_table


def test_exported_lines_are_complete_and_compressed(spark, tmp_path, monkeypatch):
    write_table(
        tmp_path,
        "hub_messages",
        [message(offset, body(event(f"id {offset}"))) for offset in range(200)],
    )
    monkeypatch.setattr(collector, "scratch_folder", lambda *_: f"{tmp_path}/lines")
    lines = [
        row.line
        for row in collector.collector_records_encode(spark, str(tmp_path)).collect()
    ]
    compressed = b"".join(path.read_bytes() for path in tmp_path.glob("lines/part-*"))
    assert len(lines) == 200 and len(compressed) < sum(map(len, lines)) / 2
    assert sorted(gzip.decompress(compressed).decode().splitlines()) == sorted(lines)
