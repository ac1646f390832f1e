import json
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ringload.functions.encodings import decode_text
from ringload.functions.json_decoding import decode_json, decode_json_bytes, json_to_map
from ringload.functions.json_encoding import encode_container, encode_json
from ringload.jobs.documents import feeds
from ringload.operators.documents import decode_documents, explode_json_members
from ringload.operators.validation import REJECT_REASON
from ringload.sources.local import create_local_dataframe
from ringload.sources.table import KeyedTable
from tests import plain
from tests.support import assert_same_rows, collect_dicts, input_rows, get_physical_plan

SCHEMA = "n int, big bigint, text string, tags array<string>, inner struct<n: int, grid: array<array<int>>>"
FIELD_TYPES = {
    "n": 32,
    "big": 64,
    "text": str,
    "tags": [str],
    "inner": {"n": 32, "grid": [[32]]},
}
CONTEXT_FIELD_TYPES = {"device": str, "page": 32}
FEEDBACK_FIELD_TYPES = {
    "user_id": 64,
    "item_id": 64,
    "kind": str,
    "dwell_ms": 32,
    "tags": [str],
    "context": CONTEXT_FIELD_TYPES,
}

# Synthetic documents covering JSON grammar edge cases, most of them deliberately malformed.
EDGE_CASES = [
    None,
    *r"""
    {}
    {"n":1,"z":2,"N":3}
    {"n":"5","big":"-007","text":1.50}
    {"n":-1.9,"big":9223372036854775807.9,"text":1E+2}
    {"n":1e3,"big":9.007199254740993e15,"text":true}
    {"n":1e-999999999,"big":-0.0,"text":-0}
    {"n":0.99999999999999999999999}
    {"n":2147483648}
    {"n":-2147483648.5}
    {"big":9223372036854775808}
    {"big":1e999999999}
    {"n":"1.5"}
    {"n":" 5"}
    {"n":"5\n"}
    {"n":""}
    {"n":true}
    {"text":{"a":1}}
    {"text":[]}
    {"text":"{\"a\":1}","tags":["[",null,7,false,"","|","1|"]}
    {"text":"\u00e9\ud83e\udde9\/\b\"\\","\u006e":4}
    {"tags":"plain"}
    {"tags":"[]"}
    {"tags":[["a"]]}
    {"tags":{}}
    {"tags":"plain","tags":["last"],"n":"x","n":null}
    {"inner":{"n":"x","n":2,"grid":[[1,"2",null],null,[]]}}
    {"inner":{}}
    {"inner":[]}
    {"inner":[{"n":1}]}
    {"inner":"{}"}
    {"inner":{"grid":[[1,"x"]]}}
    {"end":"x","|n":1,"":0,"a.b":null}
    {"n":1} x
    {"n":1}{"n":2}
    {"n":1},{"n":2}
    {"n":1}]
    ],"values":[{"n":1}
    {"n":1}],"fault":null,"x":[{}
    {"n":1},{"end":""}]
    {"n":1,}
    {"text":{]"a":null}}
    {"text":1e999,"tags":[-1e999,1.0,-0,100000000000000000000]}
    {"text":1e999}
    {"text":-0}
    {"tags":[1.50]}
    {"n":1,"inner":{"n":2,"grid":[[3]],"other":{"n":"x"}},"n":null}
    {"inner":""}
    {"tags":""}
    {"z":[1,]}
    {'n':5}
    {"z":NaN}
    {"z":-Infinity}
    {"z":01}
    {"z":1.}
    {"z":.5}
    {"z":+1}
    {"z":"\x"}
    {1:2}
    {12 :2}
    {n:1}
    {"n":1/**/}
    {"n":
    {"text":"cut
    {"text":"cut\
    [{"n":1}]
    null
    5
    "text"
    """.strip().split("\n    "),
    "",
    " ",
    ' \t{ "n" : 1 }\r\n',
    '{"text":"raw\nline"}',
    '\ufeff{"n":1}',
    '{"text":"' + 'long \\" ' * 50_000 + '"}',
    '{"text":"' + 'cut \\" ' * 50_000,
]


def _mutate_edge_cases(count):
    """Yield synthetic fuzz inputs by applying a few random character edits to the short edge cases."""
    rng = random.Random(3)
    seeds = [
        text for text in EDGE_CASES if text and len(text) < 200 and "\\u" not in text
    ]
    for _ in range(count):
        text = rng.choice(seeds)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice([*'{}[]",:\\|-.e019 n', "", "null"])
                + text[pos + rng.randint(0, 1) :]
            )
        yield text


def _evaluate_expression(spark, expression):
    return collect_dicts(spark.range(1).select(expression.alias("value")))[0]["value"]


def _members(text):
    return [
        {
            "field_name": name,
            "json_type": (json_type := plain.json_type(value)),
            "text_value": (
                json.dumps(value)
                if json_type == "boolean"
                else value if json_type == "string" else None
            ),
            "number_value": float(value) if json_type == "number" else None,
            "value": value,
        }
        for name, value in (plain.parse_json_object(text) or {}).items()
    ]


def _parse_members(df):
    """Collect the members and parse their JSON values, since the exact serialization is unspecified."""
    for row in (members := collect_dicts(df)):
        row["value"] = plain.parse_json_object('{"v":' + row.pop("value_json") + "}")[
            "v"
        ]
    return sorted(members, key=str)


def _load_unique_messages(data_dir):
    return {
        row["msg_id"]: row for row in input_rows(data_dir, "feedback_messages")
    }.values()


def test_decode_json_matches_reference_parser(spark):
    texts = [*EDGE_CASES, *_mutate_edge_cases(4000)]
    decoded_df = create_local_dataframe(spark, zip(texts), "text string").withColumn(
        "value", decode_json(F.col("text"), SCHEMA)
    )
    assert_same_rows(
        decoded_df,
        [{"text": text, "value": plain.decode(text, FIELD_TYPES)} for text in texts],
    )


def test_explode_json_members_matches_reference_parser(spark):
    texts = [*EDGE_CASES, *_mutate_edge_cases(2000)]
    members_df = explode_json_members(
        create_local_dataframe(spark, enumerate(texts), "id int, text string"), "text"
    )
    expected = [
        {"id": doc_id, **member}
        for doc_id, text in enumerate(texts)
        for member in _members(text)
    ]
    assert _parse_members(members_df) == sorted(expected, key=str)


@pytest.mark.parametrize("text", ['{"n":', "{'n':5}", "", None])
def test_strict_decoding_fails_on_malformed_text(spark, text):
    documents_df = create_local_dataframe(spark, [('{"n":1}',), (text,)], "doc string")
    with pytest.raises(PySparkException, match="malformed JSON"):
        decode_documents(documents_df, "doc", "n int", strict=True).collect()


def test_decoding_runs_once_per_row_in_the_jvm(spark):
    documents_df = spark.range(3).select(F.col("id").cast("string").alias("doc"))
    plan = get_physical_plan(
        decode_documents(documents_df, "doc", "a int, b int").filter(
            "a > 0 AND outcome = 'ok'"
        )
    )
    assert plan.count("regexp_replace") == 1 and "Python" not in plan


@pytest.mark.parametrize(
    ("text", "kind", "expected"),
    [
        ('{"a":1,"b":"2","a":3}', "int", [("b", 2), ("a", 3)]),
        ('{"a":1,"b":null}', "string", [("a", "1"), ("b", None)]),
        ('{"a":[1],"b":[]}', "array<int>", [("a", [1]), ("b", [])]),
        ("{}", "int", []),
        ('{"a":"x"}', "int", None),
        ("[]", "int", None),
    ],
)
def test_json_to_map_with_typed_values(spark, text, kind, expected):
    assert _evaluate_expression(spark, json_to_map(F.lit(text), kind)) == expected


def test_json_to_map_round_trips_mixed_types(spark):
    text = '{"a":1.5,"b":{"c":["x",2]},"d":"|","e":null}'
    assert _evaluate_expression(spark, encode_json(json_to_map(F.lit(text)))) == text


@pytest.mark.parametrize(
    ("text", "kind", "expected"),
    [
        ('"x"', "string", "x"),
        (" 7 ", "int", 7),
        ("7,8", "int", None),
        ('[1,"2"]', "array<long>", [1, 2]),
        ("false", "boolean", False),
        ('"false"', "boolean", None),
    ],
)
def test_decodes_top_level_scalars_and_arrays(spark, text, kind, expected):
    assert _evaluate_expression(spark, decode_json(F.lit(text), kind)) == expected


def test_all_storable_types_round_trip(spark):
    values = {
        "d double": float("-inf"),
        "f float": 0.5,
        "price decimal(10,2)": Decimal("-1.10"),
        "ok boolean": True,
        "day date": date(1946, 6, 25),
        "at timestamp_ntz": datetime(2025, 3, 9, 2, 30, 0, 123_456),
        "data binary": b"\xff",
    }
    df = create_local_dataframe(
        spark, [list(values.values())], ", ".join(values)
    ).withColumns(
        {
            "m": F.create_map(F.lit(1), F.lit('\x00"é')),
            "zoned": F.col("at").cast("timestamp"),
        }
    )
    restored_df = df.select(
        decode_json(encode_json(F.struct("*")), df.schema, True).alias("row")
    ).select("row.*")
    assert_same_rows(restored_df, df.toArrow())


@pytest.mark.parametrize(
    "text", ["1970-01-02", "1970-01-02T00:00:00", "1970-01-02 02:00:00.0+02:00"]
)
def test_timestamps_without_offset_default_to_utc(spark, text):
    assert (
        _evaluate_expression(
            spark, F.unix_seconds(decode_json(F.lit(json.dumps(text)), "timestamp"))
        )
        == 86_400
    )


def test_encode_json(spark):
    nested = F.expr("named_struct('a', 1, 'b', array('x', 'y'), 'c', int(NULL))")
    assert (
        _evaluate_expression(spark, encode_json(nested))
        == '{"a":1,"b":["x","y"],"c":null}'
    )
    assert (
        _evaluate_expression(spark, encode_json(nested, pretty=True))
        == '{\n  "a" : 1,\n  "b" : [ "x", "y" ],\n  "c" : null\n}'
    )
    assert (
        _evaluate_expression(spark, encode_json(F.lit('é🧩/"\\\t\x1f\x7f')))
        == '"é🧩/\\"\\\\\\t\\u001F\x7f"'
    )
    assert _evaluate_expression(spark, encode_json(F.lit(None).cast("string"))) is None


def test_bytes_are_decoded_by_bom_without_replacement_characters(spark):
    # Synthetic data: valid documents in each encoding, then random bytes after each byte order mark (BOM).
    text = '{"text":"é🧩\ufffe"}'
    rng = random.Random(1)
    boms = {
        "utf-8": b"\xef\xbb\xbf",
        "utf-16-le": b"\xff\xfe",
        "utf-16-be": b"\xfe\xff",
    }
    valid = [
        text.encode(),
        *(bom + text.encode(charset) for charset, bom in boms.items()),
    ]
    fuzzed = [
        bom
        + bytes(
            rng.choices(
                b"\x00a\xc3\xa9\xd8\xdb\xdc\xdf\xed\xa0\xf0\xff", k=rng.randint(0, 6)
            )
        )
        for bom in (b"", *boms.values())
        for _ in range(400)
    ]
    df = create_local_dataframe(spark, zip([*valid, *fuzzed]), "data binary")
    assert_same_rows(
        df.withColumn("text", decode_text(F.col("data"))),
        [{"data": data, "text": plain.text_of(data)} for data in (*valid, *fuzzed)],
    )
    decoded_df = create_local_dataframe(spark, zip(valid), "data binary").select(
        decode_json_bytes(F.col("data"), "text string")
    )
    assert [row[0].text for row in decoded_df.collect()] == ["é🧩\ufffe"] * 4


def test_bytes_without_bom_use_given_charset(spark):
    without_bom = F.lit('{"n":1}'.encode("utf-16-be"))
    assert _evaluate_expression(
        spark, decode_json_bytes(without_bom, "n int", charset="UTF-16BE")
    ) == {"n": 1}
    assert _evaluate_expression(spark, decode_json_bytes(without_bom, "n int")) is None
    with pytest.raises(ValueError):
        decode_text(without_bom, "KOI8-R")


def test_decode_feedback_quarantines_malformed_payloads(spark, odd_dir, tmp_path):
    expected, malformed = [], []
    for message in _load_unique_messages(odd_dir):
        value = plain.decode(message["payload"], FEEDBACK_FIELD_TYPES)
        fields = dict(value or dict.fromkeys(FEEDBACK_FIELD_TYPES))
        context = fields.pop("context") or dict.fromkeys(CONTEXT_FIELD_TYPES)
        expected.append(
            {
                "msg_id": message["msg_id"],
                "malformed": value is None,
                **fields,
                **context,
            }
        )
        malformed += (
            []
            if value
            else [{"msg_id": message["msg_id"], "payload": message["payload"]}]
        )
    assert_same_rows(feeds.decode_feedback(spark, odd_dir, str(tmp_path)), expected)
    quarantine_df = spark.read.parquet(
        *map(str, tmp_path.glob("feedback/*/outcome=m*"))
    )
    assert_same_rows(quarantine_df.select("msg_id", "payload"), malformed)


def test_decode_sessions(spark, odd_dir):
    field_types = {"step": 32, "cart": [str], "coupon": str}
    expected = []
    for session in input_rows(odd_dir, "session_blobs"):
        text = (
            None
            if session["doc_bytes"] is None
            else plain.text_of(session["doc_bytes"])
        )
        value = plain.decode(text, field_types)
        stage_results = {
            "missing": session["doc_bytes"],
            "bad_encoding": text,
            "malformed": value,
            "ok": None,
        }
        outcome = next(name for name, result in stage_results.items() if result is None)
        expected.append(
            {
                "blob_id": session["blob_id"],
                "outcome": outcome,
                **(value or dict.fromkeys(field_types)),
            }
        )
    assert_same_rows(feeds.decode_sessions(spark, odd_dir), expected)


def test_feedback_members_and_field_stats(spark, odd_dir):
    members = [
        (message, member)
        for message in _load_unique_messages(odd_dir)
        for member in _members(message["payload"])
    ]
    expected = [{"msg_id": message["msg_id"], **member} for message, member in members]
    assert _parse_members(feeds.feedback_members(spark, odd_dir)) == sorted(
        expected, key=str
    )

    sent_times_by_field = {}
    for message, member in members:
        sent_times_by_field.setdefault(
            (member["field_name"], member["json_type"]), []
        ).append(message["sent_at"])
    expected_stats = [
        {
            "field_name": name,
            "json_type": json_type,
            "message_count": len(sent_times),
            "first_sent": min(filter(None, sent_times), default=None),
            "last_sent": max(filter(None, sent_times), default=None),
            "known": name in FEEDBACK_FIELD_TYPES,
        }
        for (name, json_type), sent_times in sent_times_by_field.items()
    ]
    assert_same_rows(feeds.feedback_field_census(spark, odd_dir), expected_stats)


def test_export_latest_feedback(spark, odd_dir, tmp_path):
    latest, rejects = {}, []
    for message in sorted(
        _load_unique_messages(odd_dir),
        key=lambda row: (row["sent_at"] or datetime.min, row["msg_id"]),
    ):
        value = plain.decode(
            message["payload"], {"user_id": 64, "item_id": 64, "kind": str}
        )
        if value is None or None in (value["user_id"], value["item_id"]):
            rejects.append(
                {
                    "payload": message["payload"],
                    REJECT_REASON: "null_key" if value else "malformed",
                }
            )
        else:
            sent_at = plain.truncate_to_millis(message["sent_at"])
            latest[value["user_id"], value["item_id"]] = {
                **value,
                "msg_id": message["msg_id"],
                "sent_at": sent_at,
            }
    assert_same_rows(
        feeds.export_latest_feedback(spark, odd_dir, str(tmp_path)),
        list(latest.values()),
    )
    assert_same_rows(
        KeyedTable(spark, str(tmp_path), feeds.FEEDBACK)
        .quarantine()
        .select("payload", REJECT_REASON),
        rejects,
    )


def test_scientific_notation_is_truncated_not_rounded(spark):
    expected = {
        "1.99999999999999999999e0": 1,
        "9.9999999999999999999e-1": 0,
        "-0.000123999999999999999999E+6": -123,
        "-9.223372036854775808e18": -(2**63),
        "9.223372036854775808e18": None,
        "120e-1": 12,
        "0.0e99999999999999999999": 0,
        "5e-99999999999999999999": 0,
        "5e99999999999999999999": None,
    }
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert (
        dict(df.select("text", decode_json(F.col("text"), "bigint")).collect())
        == expected
    )


@pytest.mark.parametrize(
    ("text", "kind"),
    [('"abc', "string"), ('"12', "int"), ('"', "string"), ('",', "string")],
)
def test_unterminated_string_is_malformed(spark, text, kind):
    assert _evaluate_expression(spark, decode_json(F.lit(text), kind)) is None


def test_parser_limits_on_nesting_depth_and_field_name_length(spark):
    def decode_with(extra_member):
        return _evaluate_expression(
            spark, decode_json(F.lit(f'{{"a":1.5,{extra_member}}}'), "a int")
        )

    assert decode_with(f'"x":{"[" * 990}{"]" * 990}') and decode_with(
        f'"{"x" * 49_000}":0'
    )
    assert (
        decode_with(f'"x":{"[" * 1200}{"]" * 1200}') is None
        and decode_with(f'"{"x" * 60_000}":0') is None
    )


@pytest.mark.parametrize("encode", [encode_json, encode_container])
def test_value_is_serialized_once(spark, encode):
    plan = (
        spark.range(2)
        .select(encode(F.struct("id")).alias("text"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("to_json") + plan.count("StructsToJsonEvaluator") == 1


@pytest.mark.parametrize("charset", ["UTF-32LE", "UTF-32BE"])
def test_decodes_utf32_with_explicit_charset(spark, charset):
    text = '"é🧩\U0010ffff"'
    # Deliberately corrupted: a lone surrogate, an out-of-range code point, and a truncated code unit.
    corrupted = [
        '"\ud800"'.encode(charset, "surrogatepass"),
        b"\0\x11\x11\0",
        text.encode(charset)[:-1],
    ]
    values = [text.encode(charset), f"\ufeff{text}".encode(charset), *corrupted, None]
    df = spark.createDataFrame([(value,) for value in values], "data binary").coalesce(
        1
    )
    decoded = df.select(
        decode_json_bytes(F.col("data"), "string", charset=charset)
    ).collect()
    assert [row[0] for row in decoded] == [text[1:-1]] * 2 + [None] * 4
