"""Tests that parsing matches Python's JSON parser on synthetic, randomly corrupted documents."""

import json
import random

from pyspark.sql.functions import map_keys, struct, to_json

from lauter.functions.json import extract_fields, parse_object
from lauter.functions.responses import page_error, record_count
from lauter.operators.pages import explode_records
from lauter.plans.silver import refresh_silver
from lauter.sources.tables import PathTable
from tests.helpers import make_df, make_input_df, rows

FRAGMENTS = ["", "", *'{}[]",:\\ 01e.-\n\t`', "null", "true", '"id"', "[]", "{}", "NaN"]


def generate_corrupted_copies(text, count):
    rng, copies = random.Random(1), set()
    while len(copies) < count:
        copy = text
        for _ in range(rng.randrange(1, 4)):
            pos = rng.randrange(len(copy) + 1)
            copy = (
                copy[:pos]
                + rng.choice(FRAGMENTS)
                + copy[pos + rng.choice([0, 0, 1, 1, 3, 6]) :]
            )
        copies.add(copy)
    return sorted(copies)


def parsed(text):
    """Parse ``text`` as strict JSON (no NaN), returning None if it is invalid."""
    try:
        return json.loads(text, parse_constant=int)
    except ValueError:
        return None


def generate_json_value(rng, depth):
    if depth and rng.random() < 0.3:
        return [generate_json_value(rng, depth - 1) for _ in range(rng.randrange(3))]
    if depth and rng.random() < 0.5:
        keys = rng.sample(
            ["a", "A", "", "x y", "`", "OBJECT", "VOID", "a.b", "é:<,>", "1"],
            rng.randrange(3),
        )
        return {key: generate_json_value(rng, depth - 1) for key in keys}
    return rng.choice([None, True, 1, 2**63, 10**40, 1.5, 1e-30, "", "text"])


def leaves(value):
    """Count the non-null leaves of a JSON value, including those in embedded JSON strings."""
    if isinstance(value, str) and value.startswith(("[", "{")):
        value = json.loads(value)
    if isinstance(value, dict):
        value = list(value.values())
    return (
        sum(map(leaves, value)) if isinstance(value, list) else int(value is not None)
    )


def test_object_parsing_matches_python_json(spark):
    payloads = generate_corrupted_copies(
        '{"id":"a","n":1.5,"x":[1,{"y":null}],"o":{"k":"v"}}', 5_000
    )
    documents_df = make_df(spark, "payload string", zip(payloads))
    result_df = documents_df.select(
        "payload", extract_fields("payload", ["id"]), map_keys(parse_object("payload"))
    )
    for payload, fields, keys in result_df.collect():
        if isinstance(value := parsed(payload), dict):
            assert fields is not None and sorted(keys) == sorted(value), payload
        else:
            assert fields is None and keys is None, payload


def test_page_validation_matches_python_json(spark):
    bodies = generate_corrupted_copies('[{"id":"a","x":[1]},{"id":2,"o":{}}]', 5_000)
    responses_df = make_df(
        spark, "body string, status int", [(body, 200) for body in bodies]
    )
    for body, *result in responses_df.select(
        "body", record_count(), page_error(record_count())
    ).collect():
        if not isinstance(items := parsed(body), list):
            assert result == [None, "not_array"], body
        elif all(
            isinstance(item, dict) and item.get("id") is not None for item in items
        ):
            assert result == [len(items), None], body
        else:
            assert result == [None, "bad_record"], body


def test_conflicting_field_types_do_not_drop_values(spark, tmp_path):
    rng = random.Random(2)
    documents = [
        {"id": f"{n:03}", f"field {n // 2}": generate_json_value(rng, 3)}
        for n in range(400)
    ]
    silver = PathTable(spark, str(tmp_path))
    refresh_silver(
        make_df(spark, "payload string", zip(map(json.dumps, documents))), silver
    )
    stored_rows = rows(silver.read().select("id", to_json(struct("*"))))
    assert [(record_id, leaves(text)) for record_id, text in stored_rows] == [
        (doc["id"], leaves(doc)) for doc in documents
    ]


def test_explode_records_preserves_numeric_precision(spark):
    records = [
        '{"id":1.10,"at":[45.123456789012345678901,-1e400]}',
        '{"id":1.1,"note":"' + '\\"0.50,' * 50_000 + '"}',
    ]
    responses_df = make_input_df(
        spark, "api_pages", [{"status": 200, "body": f"[{', '.join(records)}]"}]
    )
    assert rows(explode_records(responses_df), "pos", "id", "payload") == [
        (0, "1.10", records[0]),
        (1, "1.1", records[1]),
    ]
