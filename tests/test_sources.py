"""Tests for file, data lake, database and exchange rate API sources."""

import io
import os
import uuid
from dataclasses import replace
from datetime import datetime
from unittest.mock import Mock
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from martwright import LakeFolder
from martwright.schemas import RATE_PAYLOAD_SCHEMA, RAW_SCHEMAS
from martwright.session import session_options
from martwright.settings import FALLBACK_RATES
from martwright.sinks.layers import Layer
from martwright.sources.files import CorruptFileError, read_csv, read_json
from martwright.sources.rates import get_latest_rates, log_rate_call
from tests.helpers import to_multiset, create_df, collect_tuples

RUN_TIME = datetime(2021, 4, 1, 6)

# Synthetic values that are hard to round-trip without loss.
EDGE_CASE_STRINGS = [
    'a "b", c',
    "back\\",
    '\\"',
    "two\nlines",
    "cr\r\nlf",
    "a\rb",
    " pad ",
    "007",
    "NA",
    "#1",
    "Ж李",
]


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def test_csv_is_read_by_header_name(spark, tmp_path):
    text = '\ufeffExtra,Brand_Name,brand_id\r\nx,"rim 16"" wide",1.0\r\n\r\ny,#N/A,oops\r\n'
    df = read_csv(spark, write(tmp_path / "brands.csv", text), RAW_SCHEMAS["brands"])
    assert df.columns == ["brand_id", "brand_name", "row_no", "Extra"]
    assert collect_tuples(df) == [(1, 'rim 16" wide', 1, "x"), (None, None, 2, "y")]


def test_csv_schema_inference_uses_narrowest_types(spark, tmp_path):
    df = read_csv(
        spark, write(tmp_path / "new.csv", "a,b.c,d,e\n1,1,1,\nNA,2.0,x,NULL\n")
    )
    assert df.dtypes == [
        ("a", "bigint"),
        ("b.c", "double"),
        ("d", "string"),
        ("e", "string"),
    ]
    assert collect_tuples(df) == [(1, 1.0, "1", None), (None, 2.0, "x", None)]


@pytest.mark.parametrize(
    "schema", [RAW_SCHEMAS["brands"], None], ids=["declared", "inferred"]
)
@pytest.mark.parametrize(
    "text",
    [
        '{"brand_id": 1, "brand_name": "NA"}\n{"brand_id": 2}\n',
        '[\n {"brand_name": "NA", "brand_id": 1},\n {"brand_id": 2, "brand_name": null}\n]',
        '{\n "brand_id": {"0": 1, "1": 2},\n "brand_name": {"0": "NA"}\n}',
    ],
    ids=["lines", "records", "columns"],
)
def test_all_json_layouts_produce_same_dataframe(spark, tmp_path, text, schema):
    df = read_json(spark, write(tmp_path / "brands.json", text), schema)
    assert df.dtypes[:2] == [("brand_id", "bigint"), ("brand_name", "string")]
    assert to_multiset(df) == to_multiset(
        [(1, "NA", 1), (2, None, 2)] if schema else [(1, "NA"), (2, None)]
    )


@pytest.mark.parametrize("names", ["abcd", "dcba"])
def test_json_layout_and_columns_are_detected_per_file(spark, tmp_path, names):
    texts = [
        '[{"store_id": 1, "product_id": 1, "quantity": 1}, {"store_id": 9007199254740993}]',
        '{"store_id": 3, "product_id": 3, "quantity": 3}\n' * 3_000
        + '{"note": "late"}',
        '{"quantity": {"b": 5, "a": 4}, "store_id": {"a": 4, "b": 5}}',
        "{}",
    ]
    for name, text in zip(names, texts):
        write(tmp_path / f"{name} [%41].json", text)
    assert to_multiset(
        read_json(spark, str(tmp_path), RAW_SCHEMAS["stocks"])
    ) == to_multiset(
        [(1, 1, 1, None), (2**53 + 1, None, None, None), (None, None, None, "late")]
        + [(3, 3, 3, None)] * 3_000
        + [(4, None, 4, None), (5, None, 5, None)]
    )


def test_csv_files_are_unioned_by_header_and_split_unless_multiline(spark, tmp_path):
    write(tmp_path / "plain.csv", "id,name\n" + '1,16" rim\n2,"a,""b"""\n' * 500)
    write(tmp_path / "broken lines.csv", 'note,id\n5" wide,3\n"two\nlines,",4\n')
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        df = read_csv(spark, str(tmp_path)).select("id", "name", "note")
        assert df.rdd.getNumPartitions() > 4
    assert to_multiset(df) == to_multiset(
        [(1, '16" rim', None), (2, 'a,"b"', None)] * 500
        + [(3, None, '5" wide'), (4, None, "two\nlines,")]
    )


@pytest.mark.parametrize("rest", ["3,c\n4,d\n", '3,"c"\n4,d\n'])
def test_unclosed_quote_raises_error_with_file_name(spark, tmp_path, rest):
    # The quote is intentionally left unclosed.
    path = write(tmp_path / "brands.csv", f'brand_id,brand_name\n1,"a"\n2,"b\n{rest}')
    with pytest.raises(
        (CorruptFileError, Py4JJavaError, PySparkException), match="brands.csv"
    ):
        read_csv(spark, path, RAW_SCHEMAS["brands"]).collect()


def test_table_names_may_start_with_underscore(spark, tmp_path):
    for path in (
        "_file.csv",
        "_folder.csv/part.csv",
        "_old/deep.csv",
        "_temporary/draft.csv",
    ):
        write(tmp_path / path, "n\n1")
    tables = LakeFolder(spark, str(tmp_path)).read_tables()
    rows_by_table = {name: collect_tuples(df) for name, df in tables.items()}
    assert rows_by_table == dict.fromkeys(["_file", "_folder", "deep"], [(1,)])


@pytest.mark.parametrize(
    "text",
    [
        '{"brand_id": {"0": 1, "1"',
        '{"brand_id": 1, "brand_name": "a", "row_no": 1}\n{"bra',
        '[{"brand_id": 1}] [{"bra',
    ],
)
def test_truncated_json_raises_instead_of_dropping_rows(spark, tmp_path, text):
    # The files are intentionally truncated.
    with pytest.raises(Exception, match="damaged|MALFORMED"):
        read_json(
            spark, write(tmp_path / "brands.json", text), RAW_SCHEMAS["brands"]
        ).collect()


def test_rows_are_numbered_in_file_order_across_files_and_splits(spark, tmp_path):
    for name, ids in {"a.csv": range(1, 40), "b.csv": range(40, 3_000)}.items():
        write(tmp_path / name, "\n".join(["brand_id", *map(str, ids)]))
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        df = read_csv(spark, str(tmp_path), RAW_SCHEMAS["brands"])
    assert to_multiset(df) == to_multiset((n, n) for n in range(1, 3_000))


def test_csv_layer_round_trips_all_values_except_empty_strings(spark, tmp_path):
    timestamp = datetime(2016, 3, 13, 2, 30, 0, 123_456)
    rows = [(text, 0.1 + 0.2, timestamp, True) for text in [*EDGE_CASE_STRINGS, None]]
    schema = "text string, amount double, moment timestamp_ntz, flag boolean"
    layer = Layer(spark, str(tmp_path), "_cleaned", "csv")
    layer.write("notes", create_df(spark, schema, rows * 2))
    written_df = layer.write(
        "notes", create_df(spark, schema, [*rows, ("", None, None, None)])
    )
    assert to_multiset(written_df) == to_multiset([*rows, (None, None, None, None)])
    assert (tmp_path / "notes_cleaned").is_dir()


def test_layer_rejects_path_traversal_in_table_name(spark, tmp_path):
    layer = Layer(spark, str(tmp_path / "deep" / "layer"))
    assert layer.write("sizes [old]", spark.range(2)).count() == 2
    for name in ("", "..", "a/../../b"):
        with pytest.raises(ValueError, match="folder of a table"):
            layer.write(name, spark.range(1))


def test_lake_name_conflicts_resolve_by_format_priority_then_recency(spark, tmp_path):
    write(tmp_path / "a/sizes.json", '[{"size": 1}]')
    write(tmp_path / "sizes.csv", "size\n2")
    create_df(spark, "size long", [(3,), (3,)]).write.parquet(
        str(tmp_path / "v1.2/deep/sizes.parquet")
    )
    write(tmp_path / "odd [name]/colours.csv", "colour\nred")
    os.utime(write(tmp_path / "z/colours.csv", "colour\nold"), (0, 0))
    for ignored_file in ("notes.txt", "upper.CSV", "colours.csv.bak", ".hidden.csv"):
        write(tmp_path / ignored_file, "x\n1")
    tables = LakeFolder(spark, str(tmp_path)).read_tables()
    assert {name: collect_tuples(df) for name, df in tables.items()} == {
        "sizes": [(3,), (3,)],
        "colours": [("red",)],
    }


@pytest.mark.parametrize(
    "status, body",
    [
        (None, None),
        (500, '{"conversion_rates": {"A": 1}}'),
        (200, "{}"),
        (200, '{"conversion_rates": {}}'),
    ],
)
def test_failed_latest_call_uses_fallback_instead_of_earlier_rates(spark, status, body):
    calls = [
        (1, RUN_TIME, 200, '{"conversion_rates": {"EGP": 2}}'),
        (2, RUN_TIME, status, body),
    ]
    rates_df = get_latest_rates(create_df(spark, RATE_PAYLOAD_SCHEMA, calls))
    assert to_multiset(rates_df) == to_multiset(
        (*rate, True) for rate in FALLBACK_RATES.items()
    )


def test_every_rate_api_call_is_logged(spark, tmp_path, monkeypatch):
    url = "https://rates.example/latest"
    log_path = str(tmp_path / "log")
    response = addinfourl(io.BytesIO(b'{"conversion_rates": {"EGP": 2}}'), {}, url, 200)
    outcomes = [TimeoutError(), HTTPError(url, 503, "Busy", {}, None), response]
    monkeypatch.setattr("martwright.sources.rates.urlopen", Mock(side_effect=outcomes))
    for _ in outcomes:
        log_rate_call(spark, url, log_path)
    calls_df = spark.read.parquet(log_path)
    assert [call.http_status for call in calls_df.orderBy("fetch_id").collect()] == [
        None,
        503,
        200,
    ]
    assert collect_tuples(get_latest_rates(calls_df)) == [("EGP", 2.0, False)]
