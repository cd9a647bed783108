"""Column functions on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reachlens.functions import (
    age_bucket,
    click_rate_percent,
    decode_crm_status,
    decode_delivery_status,
    decode_sending_type,
    local_time,
    malformed_request_ids,
    month_diff,
    parse_content_id,
    strip_final_suffix,
    strip_unicode_space,
    time_of_day,
    transaction_id_list,
    truncate_text,
)


def _one(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_strip_unicode_space(spark):
    got = _one(spark, ["　 a b\t\n", " x ", "   ", None, "in ner"], "s string", strip_unicode_space("s"))
    assert got == ["a b", "x", "", None, "in ner"]
    again = _one(spark, got, "s string", strip_unicode_space("s"))
    assert again == got


def test_strip_final_suffix(spark):
    got = _one(spark, ["x_final", "x_final_final", "x_FINAL", "x_final ", "x_final\n", None, "_final"],
               "s string", strip_final_suffix("s"))
    assert got == ["x", "x_final", "x_FINAL", "x_final ", "x_final\n", None, ""]


def test_truncate_text(spark):
    long = "é" * 250
    got = _one(spark, [long, "short", None, "  "], "s string", truncate_text("s"))
    assert got == ["é" * 200, "short", "", "  "]


def test_parse_content_id(spark):
    got = _one(spark, [None, "12", "12.0", "12.5", "", "na", "-3", "99999999999999999999"], "s string",
               parse_content_id("s"))
    assert got == [0, 12, 12, None, None, None, -3, None]


def test_transaction_id_list(spark):
    values = ['["a","b"]', '"a"', "123", "[]", "null", "", "abc", None, '[5000077,\n"tr_x"]', "a,b", '["a","a"]']
    got = _one(spark, values, "s string", transaction_id_list("s"))
    assert got == [["a", "b"], ["a"], ["123"], [], [], [], ["abc"], [], ["5000077", "tr_x"], ["a,b"], ["a", "a"]]


def test_numeric_ids_keep_all_their_digits(spark):
    long = "12345678901234567890123456789012345678901"
    values = ["[1.25e1, 1.5e0, 12.50, 1.0, 1E+2, -0.5e-1, 5e0]", f"[{long}, \"{long}\"]", long, " 1.25e1 ", '["1.25e1", "a,\\"1e1"]',
              "[-0.0, 0e5, 1e-3, 0.00100]", "[1e30]", "[1e99999]", '[1.5, null, true, "x"]', '[{"a": 1, "b": 2}, 3]', "[[], 7, [1, 8]]", '["[{", 1e1]']
    got = _one(spark, values, "s string", transaction_id_list("s"))
    assert got == [
        ["12.5", "1.5", "12.5", "1", "100", "-0.05", "5"], [long, long], [long], ["12.5"], ["1.25e1", 'a,"1e1'],
        ["0", "0", "0.001", "0.001"], ["1" + "0" * 30], ["1e99999"], ["1.5", None, "true", "x"], ['{"a":1,"b":2}', "3"], ["[]", "7", "[1,8]"], ["[{", "10"],
    ]


def test_malformed_request_ids(spark):
    got = _one(spark, ['["a"]', "null", "", "a,b", None, "[1,\n2]"], "s string", malformed_request_ids("s"))
    assert got == [False, False, True, True, False, False]


def test_decodes(spark):
    assert _one(spark, [1, 0, 2, None], "c int", decode_sending_type("c")) == ["schedule", "instant", "unknown", "unknown"]
    assert _one(spark, [1, 2, 3, 4, 0, 7, None], "c int", decode_delivery_status("c")) == [
        "Sent", "Delivered", "Rejected", "Seen", "0", "7", None]
    assert _one(spark, [0, 1, 5, 9, None], "c int", decode_crm_status("c")) == [
        "New / Pending", "Assigned", "Disapproved", "9", None]


def test_month_diff_and_bucket(spark):
    sent = dt.datetime(2024, 6, 1)
    pubs = [dt.datetime(2024, 7, 1), dt.datetime(2024, 6, 30), dt.datetime(2024, 5, 1),
            dt.datetime(2024, 4, 30), dt.datetime(2024, 3, 1), dt.datetime(2024, 2, 1)]
    df = spark.createDataFrame([(sent, p) for p in pubs], "s timestamp_ntz, p timestamp_ntz")
    rows = df.select(month_diff("s", "p").alias("d")).select("d", age_bucket("d").alias("b")).collect()
    assert [(r.d, r.b) for r in rows] == [(-1, "1"), (0, "1"), (1, "1"), (2, "2"), (3, "3"), (4, "3+")]


def test_click_rate_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1, 32), (2, 1), (1, 3), (0, 5)], "c long, u long")
    got = [r[0] for r in df.select(click_rate_percent("c", "u")).collect()]
    assert got == [3.12, 200.0, 33.33, 0.0]


def test_local_time_rolls_over(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 6, 30, 19, 0, 0, 500000),)], "t timestamp_ntz")
    r = df.select(local_time("t").alias("l")).select("l", F.to_date("l").alias("d"), time_of_day("l").alias("h")).first()
    assert r.l == dt.datetime(2024, 7, 1, 0, 30, 0, 500000)
    assert r.d == dt.date(2024, 7, 1) and r.h == "00:30:00"
