"""Column functions: Avro frames, UTF-8, anagram keys, upper-casing and strict JSON bodies."""

import pytest
from pyspark.sql import functions as F

from recordflow.functions.avro import (
    RecordSchema, decode_frames, encode_field, encode_frame, from_long_be, long_be,
)
from recordflow.functions.json_body import parse_message
from recordflow.functions.text import anagram_key, upper_text
from recordflow.functions.utf8 import decode_utf8, is_valid_utf8

PERSON = RecordSchema(1, "persons-v1-value", "Person", (("id", "string"), ("name", "string"), ("lastname", "string")))
PERSON_REORDERED = RecordSchema(2, "persons-v1-value", "Person", (("name", "string"), ("id", "string"), ("lastname", "string")))
PERSON_EXTRA = RecordSchema(3, "persons-v1-value", "Person", (("id", "string"), ("name", "string"), ("lastname", "string"), ("nickname", "string")))
PERSON_SHORT = RecordSchema(4, "persons-v1-value", "Person", (("id", "string"), ("name", "string")))
SUBSCRIBER = RecordSchema(5, "subscribers-v1-value", "Subscriber", (("id", "string"), ("name", "string"), ("age", "int"), ("is_qa_automation", "boolean")))
READER = [("id", "string"), ("name", "string"), ("lastname", "string")]


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("value,hexed", [
    (0, "00"), (-1, "01"), (63, "7E"), (64, "8001"), (8192, "808001"),
    (2147483647, "FEFFFFFF0F"), (-2147483648, "FFFFFFFF0F"),
])
def test_int_encoding_matches_avro_vectors(spark, value, hexed):
    assert one(spark, lambda c: F.hex(encode_field(c, "int")), value, "int") == hexed


def test_string_and_record_encoding_match_avro_vectors(spark):
    assert one(spark, lambda c: F.hex(encode_field(c, "string")), "") == "00"
    assert one(spark, lambda c: F.hex(encode_field(c, "string")), "é") == "04C3A9"
    row = spark.createDataFrame([("id-1", "anna", "lindgren")], "id string, name string, lastname string")
    frame = row.select(F.hex(encode_frame(PERSON, {f: F.col(f) for f in ["id", "name", "lastname"]}))).first()[0]
    assert frame == "00" + "00000001" + "0869642D3108616E6E61106C696E646772656E"
    sub = spark.createDataFrame([("s-40", "Noor", 31, True)], "id string, name string, age int, is_qa_automation boolean")
    frame = sub.select(F.hex(encode_frame(SUBSCRIBER, {f: F.col(f) for f in ["id", "name", "age", "is_qa_automation"]}))).first()[0]
    assert frame == "0000000005" + "08732D3430084E6F6F723E01"


def frames(spark, hex_values):
    return spark.createDataFrame([(bytes.fromhex(h) if h is not None else None,) for h in hex_values], "value binary")


def test_decode_resolves_writer_schemas_by_field_name(spark):
    body = "0869642D3108616E6E61106C696E646772656E"  # id-1, anna, lindgren
    reordered = "08616E6E610869642D31106C696E646772656E"  # anna, id-1, lindgren
    extra = body + "086E69636B"  # plus nickname "nick"
    short = "0869642D3108616E6E61"
    hexes = ["0000000001" + body, "0000000002" + reordered, "0000000003" + extra, "0000000004" + short,
             "0100000001" + body, "0000000009" + body, "0000000001" + body[:-4], "0000000001" + body + "00",
             "00000000", None]
    df = decode_frames(frames(spark, hexes), [PERSON, PERSON_REORDERED, PERSON_EXTRA, PERSON_SHORT], READER)
    got = [(r["status"], r["schema_id"], r["id"], r["name"], r["lastname"]) for r in df.collect()]
    assert got == [
        ("ok", 1, "id-1", "anna", "lindgren"),
        ("ok", 2, "id-1", "anna", "lindgren"),
        ("ok", 3, "id-1", "anna", "lindgren"),
        ("missing_field", 4, None, None, None),
        ("bad_magic", None, None, None, None),
        ("unknown_schema", 9, None, None, None),
        ("bad_body", 1, None, None, None),
        ("bad_body", 1, None, None, None),
        ("bad_magic", None, None, None, None),
        (None, None, None, None, None),
    ]


def test_decode_subscriber_ints_and_booleans(spark):
    good = "0000000005" + "08732D3430084E6F6F723E01"
    huge_age = "0000000005" + "02610262" + "FEFFFFFF0F" + "00"
    bad_bool = "0000000005" + "02610262" + "2E" + "02"
    df = decode_frames(frames(spark, [good, huge_age, bad_bool]), [SUBSCRIBER], list(SUBSCRIBER.fields))
    got = [(r["status"], r["age"], r["is_qa_automation"]) for r in df.collect()]
    assert got == [("ok", 31, True), ("ok", 2147483647, False), ("bad_body", None, None)]


def test_long_round_trip(spark):
    df = spark.createDataFrame([(0,), (1,), (-1,), (2**63 - 1,), (-(2**63),), (255,)], "n bigint")
    out = df.select("n", F.hex(long_be(F.col("n"))).alias("h"), from_long_be(long_be(F.col("n"))).alias("back")).collect()
    assert all(r["n"] == r["back"] for r in out)
    assert {r["n"]: r["h"] for r in out}[255] == "00000000000000FF"


def test_utf8_decoding_replaces_maximal_subparts(spark):
    cases = [b"a\xffb", b"\xe2\x82", b"\xe2\x82A", b"\xed\xa0\x80", "é😀".encode(), b""]
    df = spark.createDataFrame([(c,) for c in cases] + [(None,)], "b binary")
    out = df.select(decode_utf8("b").alias("s"), is_valid_utf8("b").alias("ok")).collect()
    for raw, row in zip(cases, out):
        assert row["s"] == raw.decode("utf-8", "replace")
        try:
            raw.decode("utf-8")
            assert row["ok"] is True
        except UnicodeDecodeError:
            assert row["ok"] is False
    assert out[-1]["s"] is None and out[-1]["ok"] is None


@pytest.mark.parametrize("value,key", [
    ("magic", "acgim"), ("cigma", "acgim"), ("ci gma", "acgim"), ("Magic", "Macgi"), ("", ""), ("  ", ""),
    ("éa", "aé"), ("b😀a😁", "ab😀😁"), ("a\tb!", "\t!ab"),
])
def test_anagram_key(spark, value, key):
    assert one(spark, anagram_key, value) == key


@pytest.mark.parametrize("value,upper", [("straße", "STRASSE"), ("ﬁx", "FIX"), ("lindgren", "LINDGREN"), ("a 😀", "A 😀")])
def test_full_upper_casing(spark, value, upper):
    assert one(spark, upper_text, value) == upper


# Request bodies below are made up for the test.
@pytest.mark.parametrize("body,error,fields", [
    ('{"id":"p7","from":"mara","to":"ole","text":"see you at nine"}', None, ("p7", "mara", "ole", "see you at nine")),
    ('{"text":"","to":"null","from":"a","id":"b"}', None, ("b", "a", "null", "")),
    ('{"id":7,"from":true,"to":"x","text":"y"}', None, ("7", "true", "x", "y")),
    ('{"to":"null"}', "id", (None, None, "null", None)),
    ('{"id":"a","to":"b"}', "from", ("a", None, "b", None)),
    ('{"id":"a","from":"b","to":{"x":1},"text":"t"}', "to", ("a", "b", None, "t")),
    ('{"id":"a","from":"b","to":"c","text":null}', "text", ("a", "b", "c", None)),
    ('  {"id":"a","from":"b","to":"c","text":"d"}  ', None, ("a", "b", "c", "d")),
    ('{"id":1.50,"from":-0e+1,"to":123456789012345678901234567890,"text":false}', None, ("1.50", "-0e+1", "123456789012345678901234567890", "false")),
    ('{"x":1,"x":2,"id":"a","from":"b","to":"c","text":"d"}', None, ("a", "b", "c", "d")),
    ('{"id":"a","id":"b","from":"b","to":"c","text":[],"text":"d"}', None, ("b", "b", "c", "d")),
    ('{"id":NaN,"from":"b","to":"c","text":"d"}', "body", (None,) * 4),
    ('{"id":01,"from":"b","to":"c","text":"d"}', "body", (None,) * 4),
    ('{"id":"a","from":"\\ud83d\\ude00","to":"\\ud83d","text":"\\u00e9"}', None, ("a", "😀", "\ufffd", "é")),
    ('{"x":' + "[" * 100_000 + "]" * 100_000 + "}", "body", (None,) * 4),
    ("{bad", "body", (None,) * 4),
    ("", "body", (None,) * 4),
    ("{'id':'a','from':'b','to':'c','text':'d'}", "body", (None,) * 4),
    ('[{"id":"a","from":"b","to":"c","text":"d"}]', "body", (None,) * 4),
    ('{"id":"a","from":"b","to":"c","text":"d"} x', "body", (None,) * 4),
    ('{"id":"a","from":"b","to":"c","text":"d"}{"id":"e"}', "body", (None,) * 4),
    ('{"id":"a","from":"b","to":"c","text":"d"}],[{"x":1}', "body", (None,) * 4),
    ('{"id":"a","from":"b","to":"c","text":"d"}} junk', "body", (None,) * 4),
    ('{"id":"a","from":"b","to":"c","text":"d', "body", (None,) * 4),
])
def test_message_body_validation(spark, body, error, fields):
    row = spark.createDataFrame([(body,)], "body string").select(parse_message(F.col("body")).alias("m")).first()["m"]
    assert row["error_field"] == error
    assert (row["id"], row["from"], row["to"], row["text"]) == fields
