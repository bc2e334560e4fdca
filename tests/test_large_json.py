"""Test that splitting a JSON document across tasks gives the same rows as a whole-file read."""

import json

import pytest

from martwright.schemas import RAW_SCHEMAS
from martwright.session import session_options
from martwright.sources import files, large_json
from tests.helpers import to_multiset

# Synthetic names with delimiters and escapes that could be mistaken for JSON syntax.
NAMES = ['a"},{"b', "back\\", "]],[[", "," * 150, "é🚲", None, '\\",', "plain"]
BRANDS = [(n, NAMES[n % len(NAMES)], n + 1) for n in range(400)]
BRANDS_AS_RECORDS = [{"brand_id": n, "brand_name": name} for n, name, _ in BRANDS]
BRANDS_AS_COLUMNS = {
    "brand_id": {n: n for n, _, _ in BRANDS},
    "brand_name": {n: name for n, name, _ in reversed(BRANDS)},
}


@pytest.fixture
def read_in_pieces(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "_WHOLE_JSON_BYTES", 100)
    monkeypatch.setattr(large_json, "_PIECES_PER_BLOCK", 37)

    def read(content):
        path = tmp_path / "brands.json"
        path.write_text(content, encoding="utf-8-sig")
        with session_options(spark, {"spark.sql.files.maxPartitionBytes": "6k"}):
            return to_multiset(files.read_json(spark, str(path), RAW_SCHEMAS["brands"]))

    return read


@pytest.mark.parametrize(
    ("document", "indent"),
    [(BRANDS_AS_RECORDS, None), (BRANDS_AS_COLUMNS, None), (BRANDS_AS_COLUMNS, 1)],
)
def test_split_read_preserves_records_and_order(read_in_pieces, document, indent):
    assert read_in_pieces(
        json.dumps(document, indent=indent, ensure_ascii=False)
    ) == to_multiset(BRANDS)


def test_malformed_large_json_error_includes_file_name(read_in_pieces):
    # Truncate the document to make it invalid JSON.
    with pytest.raises(Exception, match="brands.json is damaged"):
        read_in_pieces(json.dumps(BRANDS_AS_RECORDS)[:-1])
