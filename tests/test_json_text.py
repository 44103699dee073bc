"""Tests for JSON text functions. Inputs are synthetic, and many are deliberately malformed."""

import json

from pyspark.sql.functions import col, lit

from milepost.functions import json_text


def apply_to_texts(spark, column_fn, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(col("text"))).collect())


def test_children_are_returned_verbatim(spark):
    long_string = json.dumps('",\\' * 30_000)
    expected = {
        "[]": [],
        " {\n} ": [],
        "[1.10,1e400,[2,[3]]]": ["1.10", "1e400", "[2,[3]]"],
        '{"a,":"}","b":{"c":1,"c":2}}': ['"a,":"}"', '"b":{"c":1,"c":2}'],
        r'["\\","\",["]': [r'"\\"', r'"\",["'],
        f"[{long_string},0]": [long_string, "0"],
        f"[{','.join(['[1,2]'] * 200_000)}]": ["[1,2]"] * 200_000,
    }
    assert apply_to_texts(spark, json_text.children, expected) == expected


def test_with_members_upserts_keys_and_preserves_other_members(spark):
    expected = {
        '{"n":0,"a":1.10,"\\u006e":0,"b":{"n":1,"n":2}}': '{"n":5,"a":1.10,"b":{"n":1,"n":2}}',
        **dict.fromkeys(
            [None, "", "null", "{}", '[{"a":1}]', '{"a":1}}', "{'a':1}"], '{"n":5}'
        ),
    }
    merged = apply_to_texts(
        spark, lambda text: json_text.with_members(text, {"n": lit(5)}), expected
    )
    assert merged == expected


def test_get_string_member_returns_only_top_level_strings_from_valid_objects(spark):
    expected = {
        ' {"x": {"y": 1, "y": 2}, "name": "\\u00e9"} ': "é",
        '{"name": ""}': "",
        '{"name": 1}': None,
        '{"name": 1e400}': None,
        '{"name": {"\\ud800": 1, "a": 2}}': None,
        '{"name": null}': None,
        '{"name": ["a"]}': None,
        '{"Name": "a"}': None,
        '{"x": {"name": "a"}}': None,
        '[{"name": "a"}]': None,
        json.dumps('{"name": "a"}'): None,
        '{"name": "a"': None,
        '{"name": "a"}, 1': None,
        '{"name": "a", "x": NaN}': None,
    }
    assert (
        apply_to_texts(
            spark, lambda text: json_text.get_string_member(text, "name"), expected
        )
        == expected
    )


def test_get_string_members_with_and_without_duplicate_keys(spark):
    elements = (
        '{"name": "a"}, {"name": 1}, null, "{\\"name\\": \\"b\\"}", [{"name": "c"}]'
    )
    expected = {
        "[]": [],
        f"[{elements}]": ["a"],
        f'[{elements}, {{"x": 1, "x": 2, "name": "d"}}]': ["a", "d"],
    }
    assert (
        apply_to_texts(
            spark, lambda text: json_text.get_string_members(text, "name"), expected
        )
        == expected
    )
