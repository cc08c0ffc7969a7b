import hashlib
import random
import time

import pytest
from pyspark.sql import functions as F

from slowfleet.functions import statements
from slowfleet.functions.statements import (
    mask_literals,
    fingerprint,
    like_patterns,
    extract_tables,
    query_id,
)
from tests import brute_force
from tests.support import comparable, evaluate

FINGERPRINT_CASES = {
    "SELECT * FROM orders WHERE o_orderkey = 69": "select * from orders where o_orderkey = ?",
    "INSERT INTO lineitem VALUES (7, '7.50'), (8,\"x\") ;": "insert into lineitem values (?+)",
    "a IN(1,2 ,3) AND b in (c, 1) AND min(1)": "a in (?+) and b in (c, ?) and min(?)",
    "SELECT t1.c2, 0x1F, -3.5e+10, 12ab, _9": "select t1.c2, ?, -?, 12ab, _9",
    "SELECT /* it's */ 'a -- b', `it's#` # don't\n--x": "select ?, `it's#` --x",
    "SELECT 'O''Neb', 'back\\'slash', 'unclosed": "select ?, ?, 'unclosed",
    "SELECT\tGRÖSSE\r\n FROM t;;": "select grösse from t;",
    "/* only a comment */": "",
    "/*/ 1": "/*/ ?",
}
TABLE_REFERENCE_CASES = {
    "SELECT * FROM Orders o JOIN `crm-eu`.`a.b` USING (id)": (
        ("shop", "Orders"),
        ("crm-eu", "a.b"),
    ),
    "/* c */ update t SET note = 'from nowhere'": (("shop", "t"),),
    "INSERT INTO a SELECT * FROM\na ON DUPLICATE KEY UPDATE x = 1": (("shop", "a"),),
    "SELECT valid_from x FROM a, b": (("shop", "a"),),
    "SELECT 1 FROM (SELECT 2) d": (),
}
FRAGMENTS = [
    *"'\"`\\#;,()? \n\t_.é",
    "''",
    "/*",
    "*/",
    "-- ",
    "-",
    "1",
    "0x",
    "e",
    "IN",
    "values",
    "(1,2)",
    "a",
]
FRAGMENTS += ["LIKE", " like '", ' like"', "\\'", '\\"', "\uffff", "\uffff!", "\uffff+"]


def shape(text):
    return fingerprint(mask_literals(text))


def generate_random_statements():
    rng = random.Random(1)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(20_000)]


@pytest.fixture(
    params=[0, statements.SHORT_TEXT_BYTES],
    ids=["dead openers marked", "as short texts"],
)
def any_text_length(request, monkeypatch):
    monkeypatch.setattr(statements, "SHORT_TEXT_BYTES", request.param)


def test_known_fingerprints(spark):
    assert evaluate(spark, shape, list(FINGERPRINT_CASES)) == list(
        FINGERPRINT_CASES.values()
    )


def test_query_id_is_uppercase_md5(spark):
    assert evaluate(spark, query_id, ["größe ?"]) == [
        hashlib.md5("größe ?".encode()).hexdigest().upper()
    ]


def test_fingerprints_match_brute_force_scan(spark, any_text_length):
    texts = generate_random_statements()
    assert evaluate(spark, shape, texts) == [
        brute_force.fingerprint(text) for text in texts
    ]


def test_like_patterns_match_brute_force_scan(spark, any_text_length):
    texts = generate_random_statements()
    expected = [brute_force.extract_like_patterns(text) for text in texts]
    assert evaluate(spark, like_patterns, texts) == expected
    assert sum(map(len, expected)) > 100


def test_fingerprint_handles_very_long_strings_comments_and_lists(spark):
    filler = "it''s \\' * " * 100_000
    values_sql = ",".join(["(1, 'a')"] * 100_000)
    text = f"INSERT /* {filler} */ INTO t VALUES {values_sql} ON DUPLICATE KEY UPDATE a = '{filler}'"
    assert evaluate(spark, shape, [text]) == [
        "insert into t values (?+) on duplicate key update a = ?"
    ]


def test_extracts_table_references(spark):
    actual = evaluate(
        spark,
        lambda text: extract_tables(mask_literals(text), F.lit("shop")),
        list(TABLE_REFERENCE_CASES),
    )
    assert comparable(actual) == tuple(TABLE_REFERENCE_CASES.values())
