"""Test JSON parsing, field rescue and schema inference. All malformed and edge-case records are synthetic."""

import json
from collections import defaultdict
from collections.abc import Iterator

import pytest
from tailgauge.sources import records
from tailgauge.sources.inference import feed_schema_inference
from tailgauge.sources.rescue import feed_field_rescue
from tailgauge.sources.tables import read_table
from tests.building import add_rows, make_timestamp, landed
from tests.comparing import assert_rows, run_sql

JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}
TEXT, WHOLE, NUMBER = (str,), (int,), (int, float)
EXPECTED_FIELD_TYPES = {
    "rates": {"ticker": TEXT, "results": (list,)},
    "bar": {
        "t": WHOLE,
        "n": WHOLE,
        **dict.fromkeys(("o", "c", "h", "l", "v", "vw"), NUMBER),
    },
    "positions": {
        "position_size": NUMBER,
        **dict.fromkeys(
            ("date", "currency_pair", "desk", "direction", "generated_at"), TEXT
        ),
    },
}


@pytest.fixture(scope="module")
def tricky_data(tmp_path_factory) -> str:
    rate_bodies = [
        '{"ticker": 1, "ticker": "C:EURUSD", "results": [{"c": "x", "c": 2, "n": 3, "n": 3.5}], "x": 1, "x": [2]}',
        '{"ticker": "C:EURUSD"}]',
        '{"ticker": "C:EURUSD"}, 5',
        '{"a": {"b": [[{"c": [{"d": [1, 1, {}]}, {"d": [1, 1, {}]}]}]]}, "a.b": true, "": {"": null}}',
        '{"ticker": "\\u00e9\\n\\ud83d\\udcb1", "results": [{"t": -5, "o": 1e2, "v": 12345678901234567890123}]}',
    ]
    return add_rows(
        tmp_path_factory.mktemp("tricky"),
        rate_files=[
            landed(f"rates/a/{index}.json", body, make_timestamp(index))
            for index, body in enumerate(rate_bodies)
        ],
        position_files=[
            landed(
                "positions/a.json",
                '\r\n{"desk": "a b",\r"desk": "Spot", "position_size": "NaN"}\r\n\n{',
            )
        ],
    )


@pytest.fixture(params=["tricky_data", "wild_data", "sample_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def test_duplicate_keys_use_last_value_and_trailing_text_invalidates_record(
    spark, tricky_data
):
    documents = (
        records.rate_documents(read_table(spark, tricky_data, "rate_files"))
        .orderBy("source_file")
        .collect()
    )
    assert [row.ticker for row in documents] == [
        "C:EURUSD",
        None,
        None,
        None,
        "é\n\U0001f4b1",
    ]
    assert documents[0].results == [(None, None, 2.0, None, None, None, None, None)]
    assert documents[4].results == [
        (-5, 100.0, None, None, None, None, 1.2345678901234568e22, None)
    ]


def test_position_lines_split_only_on_line_feeds(spark, tricky_data):
    lines_df = records.position_lines(
        records.split_lines(read_table(spark, tricky_data, "position_files"))
    )
    expected = [("Spot", None, "a.json"), (None, None, "a.json")]
    assert_rows(lines_df.select("desk", "position_size", "source_file"), expected)


def test_field_rescue_matches_python_reference(spark, data):
    expected = {}
    for feed, file, record_number, text, record in iter_json_records(data):
        violations = (
            find_schema_violations(record, feed)
            if isinstance(record, dict)
            else [("$", "malformed", text)]
        )
        expected |= {
            (feed, file["file_path"], record_number, field): (reason, value)
            for field, reason, value in violations
        }
    rows = feed_field_rescue(spark, data).collect()
    values = [
        row.raw_value if row.reason == "malformed" else json.loads(row.raw_value)
        for row in rows
    ]
    assert {
        row[:4]: (row.reason, value) for row, value in zip(rows, values, strict=True)
    } == expected
    assert len(rows) == len(expected)


def test_schema_inference_matches_python_reference(spark, data):
    occurrences = defaultdict(list)
    for feed, file, _, _, record in iter_json_records(data):
        for name, value in record.items() if isinstance(record, dict) else ():
            for path, json_type in iter_json_path_types(name, value):
                occurrences[feed, path, json_type].append(
                    (file["modified_at"], file["file_path"])
                )
    expected = [
        (*key, len(files), len(set(files)), min(files)[0], max(files)[0])
        for key, files in occurrences.items()
    ]
    assert_rows(feed_schema_inference(spark, data), expected)


def test_number_overflowing_double_keeps_number_type(spark, tmp_path):
    data_dir = add_rows(
        tmp_path,
        rate_files=[landed("rates/a/b.json", '{"x": -1e400, "y": [[[[[1e400]]]]]}')],
    )
    assert_rows(
        feed_field_rescue(spark, data_dir).select("raw_value"),
        [("-1e999",), ("[[[[[1e999]]]]]",)],
    )
    leaf_types_df = (
        feed_schema_inference(spark, data_dir)
        .where("json_type != 'array'")
        .select("path", "json_type")
    )
    assert_rows(leaf_types_df, [("x", "number"), ("y[][][][][]", "number")])


def iter_json_records(data_dir: str) -> Iterator[tuple]:
    for feed, table in (("rates", "rate_files"), ("positions", "position_files")):
        for file in run_sql(f"SELECT * FROM {table}", data_dir).to_pylist():
            for record_number, text in enumerate(
                [file["body"]] if feed == "rates" else file["body"].split("\n"), start=1
            ):
                if feed == "rates" or text.strip(" \t\r"):
                    try:
                        yield feed, file, record_number, text, json.loads(text)
                    except ValueError:
                        yield feed, file, record_number, text, None


def find_schema_violations(
    record: dict, record_type: str, prefix: str = ""
) -> Iterator[tuple]:
    for name, value in record.items():
        allowed_types = EXPECTED_FIELD_TYPES[record_type].get(name)
        if allowed_types is None:
            yield prefix + name, "unknown", value
        elif value is not None and (
            type(value) not in allowed_types
            or (allowed_types == WHOLE and abs(value) >= 2**63)
        ):
            yield prefix + name, "mistyped", value
        elif name == "results":
            for index, bar in enumerate(value or ()):
                if isinstance(bar, dict):
                    yield from find_schema_violations(bar, "bar", f"results[{index}].")
                elif bar is not None:
                    yield f"results[{index}]", "mistyped", bar


def iter_json_path_types(path: str, value) -> Iterator[tuple[str, str]]:
    yield path, JSON_TYPES[type(value)]
    if isinstance(value, dict):
        for name, child in value.items():
            yield from iter_json_path_types(f"{path}.{name}", child)
    if isinstance(value, list):
        for child in value:
            yield from iter_json_path_types(f"{path}[]", child)
