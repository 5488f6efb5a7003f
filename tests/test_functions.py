"""Column helpers and small aggregates checked against plain-Python versions of the same rule.

Inputs are small random rows mixed with odd ones: NULLs, empty strings, Unicode spaces,
regex metacharacters, ties, dates before 1970 and sub-second times.
"""

import datetime as dt
import random
import unicodedata

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callfold.functions.columns import (
    array_element,
    cast_value,
    classify_like,
    date_parts,
    first_present,
    flatten_struct,
    normalize_text,
    null_safe_sum,
    split_token,
    struct_fields,
    typed_null,
    whole_seconds,
)
from callfold.operators.aggregates import (
    count_rows,
    dedup_rows,
    distinct_array,
    first_by_order,
    first_date,
    latest_non_null,
    representative_value,
    weighted_total,
)
from callfold.operators.joins import lookup_first_element, lookup_trimmed
from callfold.operators.shaping import limit_rows, sort_rows

RNG = random.Random(11)


def null_first(v):
    return (v is not None, v)


def is_unicode_space(ch):
    return ch in "\t\n\x0b\x0c\r\x85" or unicodedata.category(ch) in ("Zs", "Zl", "Zp")


def unicode_strip(s):
    space = is_unicode_space
    i, j = 0, len(s)
    while i < j and space(s[i]):
        i += 1
    while j > i and space(s[j - 1]):
        j -= 1
    return s[i:j]


def test_null_safe_sum_and_first_present(spark):
    rows = [(RNG.choice([None, 0, 5, -3]), RNG.choice([None, 2]), RNG.choice([None, "", "x"])) for _ in range(60)]
    df = spark.createDataFrame(rows, "a bigint, b bigint, s string")
    got = df.select(
        null_safe_sum("a", "b").alias("t"),
        first_present("s", F.lit(None).cast("string"), default="d").alias("p"),
        first_present("a", "b").alias("q"),
        "a",
        "b",
        "s",
    ).collect()
    for r in got:
        assert r["t"] == (r["a"] or 0) + (r["b"] or 0)
        assert r["p"] == (r["s"] if r["s"] is not None else "d")
        assert r["q"] == (r["a"] if r["a"] is not None else r["b"])


def test_classify_like_first_rule_wins_and_underscore_is_a_wildcard(spark):
    rules = [("KON_BR%", "KON_BR"), ("KON%", "KON"), ("%PT", "PT")]
    names = ["KON_BR_X", "KON-BR_X", "KONX", "XX_PT", "kon_br", None, "", "KON_BR_PT"]
    df = spark.createDataFrame([(n,) for n in names], "q string")
    got = dict(df.select("q", classify_like("q", rules, "S/I").alias("c")).collect())

    def like(value, pattern):
        import re

        regex = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in pattern)
        return re.fullmatch(regex, value, re.S) is not None

    for n in names:
        expected = "S/I" if n is None else next((label for p, label in rules if like(n, p)), "S/I")
        assert got[n] == expected, n


def test_normalize_text_strips_unicode_edge_space_only(spark):
    pieces = ["a b", "Q1", "x y", "", "ñ"]
    spaces = [" ", "\t", " ", " ", "　", "\n", "​"]
    values = [RNG.choice(spaces) * RNG.randint(0, 2) + RNG.choice(pieces) + RNG.choice(spaces) * RNG.randint(0, 2) for _ in range(80)]
    values += [None, "   ", "​"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select("s", normalize_text("s", upper=True).alias("n"), normalize_text("s", trim=False).alias("raw")).collect()
    for r in got:
        if r["s"] is None:
            assert r["n"] is None
            continue
        assert r["n"] == unicode_strip(r["s"]).upper(), repr(r["s"])
        assert r["raw"] == r["s"]


@pytest.mark.parametrize("sep", ["_", ".", "|", "a|b"])
def test_split_token_on_literal_separators(spark, sep):
    alphabet = ["x", "1", sep, "", "é"]
    values = ["".join(RNG.choice(alphabet) for _ in range(RNG.randint(0, 6))) for _ in range(50)] + [None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select("s", *[split_token("s", sep, i).alias(f"t{i}") for i in range(3)]).collect()
    for r in got:
        parts = None if r["s"] is None else r["s"].split(sep)
        for i in range(3):
            assert r[f"t{i}"] == (parts[i] if parts is not None and i < len(parts) else None), (r["s"], i)


def test_array_element_safe_and_strict(spark):
    df = spark.createDataFrame([(["a", "b"],), ([],), (None,)], "xs array<string>")
    assert [r[0] for r in df.select(array_element("xs", 1)).collect()] == ["b", None, None]
    with pytest.raises(Exception):
        df.select(array_element("xs", 5, safe=False)).collect()


def test_struct_round_trip(spark):
    df = spark.createDataFrame([(1, "a"), (None, None)], "n int, s string")
    packed = df.select(struct_fields(num="n", text="s").alias("r"))
    back = packed.select(*flatten_struct("r", ["num", "text"], prefix="f_"))
    assert back.columns == ["f_num", "f_text"]
    assert sorted(back.collect(), key=repr) == sorted([(1, "a"), (None, None)], key=repr)


def test_date_parts_and_whole_seconds(spark):
    epoch = dt.datetime(1970, 1, 1)
    stamps = [epoch + dt.timedelta(microseconds=RNG.randint(-10**15, 2 * 10**15)) for _ in range(80)]
    stamps += [dt.datetime(1969, 12, 31, 23, 59, 59, 999999), dt.datetime(1970, 1, 1), dt.datetime(2024, 2, 29, 0, 0, 0, 1)]
    df = spark.createDataFrame([(s,) for s in stamps], T.StructType([T.StructField("ts", T.TimestampNTZType())]))
    day, year, month = date_parts("ts")
    got = df.select("ts", day.alias("d"), year.alias("y"), month.alias("m"), whole_seconds("ts").alias("w")).collect()
    for r in got:
        micros = (r["ts"] - epoch) // dt.timedelta(microseconds=1)
        assert r["w"] == micros // 10**6
        assert (r["d"], r["y"], r["m"]) == (r["ts"].date(), r["ts"].year, r["ts"].month)


def test_cast_value_and_typed_null(spark):
    df = spark.createDataFrame([("12",), ("x",), (None,)], "s string")
    assert [r[0] for r in df.select(cast_value("s", "int", safe=True)).collect()] == [12, None, None]
    with pytest.raises(Exception):
        df.select(cast_value("s", "int")).collect()
    assert dict(df.select(typed_null("array<string>").alias("z")).dtypes)["z"] == "array<string>"


def random_groups(n=120):
    keys = ["k1", "k2", "k3", None]
    return [
        (
            RNG.choice(keys),
            RNG.choice([None, dt.datetime(2024, 1, RNG.randint(1, 3), RNG.choice([0, 12]))]),
            RNG.choice([None, "a", "b", "c", ""]),
            RNG.choice([None, 1, 2, 3]),
        )
        for _ in range(n)
    ]


def test_group_picks_match_brute_force(spark):
    rows = random_groups()
    df = spark.createDataFrame(rows, T.StructType([
        T.StructField("k", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("v", T.StringType()),
        T.StructField("w", T.LongType()),
    ])).repartition(4)
    got = {
        r["k"]: r
        for r in df.groupBy("k").agg(
            latest_non_null("v", "ts").alias("latest"),
            first_by_order([F.col("ts"), F.col("v")], {"w": F.col("w")}).alias("first"),
            distinct_array("v").alias("vs"),
            distinct_array("v", default="none").alias("vs_default"),
            first_date("ts").alias("d"),
            weighted_total("w").alias("weighted"),
        ).collect()
    }
    reps = {r["k"]: r for r in representative_value(df, ["k"], ["v", "w"]).collect()}
    counts = {r["k"]: r["n"] for r in count_rows(df, ["k"]).collect()}
    for key in {r[0] for r in rows}:
        group = [r for r in rows if r[0] == key]
        dated = [(ts, v) for _, ts, v, _ in group if v is not None]
        if dated:
            best = max(dated, key=lambda p: (p[0] is not None, p[0] or dt.datetime.min, p[1]))
            assert got[key]["latest"] == best[1]
        else:
            assert got[key]["latest"] is None
        first = min(group, key=lambda r: (null_first(r[1]), null_first(r[2]), null_first(r[3])))
        assert got[key]["first"]["w"] == first[3]
        present = sorted({r[2] for r in group if r[2] is not None})
        assert got[key]["vs"] == (present or None)
        assert got[key]["vs_default"] == sorted({r[2] if r[2] is not None else "none" for r in group})
        dates = [r[1] for r in group if r[1] is not None]
        assert got[key]["d"] == (min(dates).date() if dates else None)
        assert got[key]["weighted"] == sum(r[3] if r[3] is not None else 1 for r in group)
        values = [r[2] for r in group if r[2] is not None]
        assert reps[key]["v"] == (min(values) if values else None)
        assert counts[key] == len(group)
    assert count_rows(df).first()["n"] == len(rows)
    assert dedup_rows(df).count() == len(set(rows))


def test_lookups_match_brute_force(spark):
    legs = [(i, RNG.choice(["Q1", " Q1", "Q1 ", "q1", "Q2\t", None, "Q3"])) for i in range(40)]
    dim = [("Q1 ", "a1"), ("Q1", "a1b"), ("\tQ2", "a2"), (None, "zz"), ("Q4", "a4")]
    left = spark.createDataFrame(legs, "id int, queue string")
    right = spark.createDataFrame(dim, "key string, attr string")
    got = sorted((tuple(r) for r in lookup_trimmed(left, right, "queue", "key").select("id", "queue", "attr").collect()), key=repr)
    expected = []
    for i, q in legs:
        hits = [a for k, a in dim if k is not None and q is not None and unicode_strip(k) == unicode_strip(q)]
        expected += [(i, q, a) for a in hits] or [(i, q, None)]
    assert got == sorted(expected, key=repr)

    lists = spark.createDataFrame([(1, ["Q1", "Q2"]), (2, []), (3, None), (4, ["Q4"]), (5, ["Q1 "])], "id int, skills array<string>")
    countries = spark.createDataFrame([("Q1", "br"), ("Q1", "cl"), ("Q4", None), (None, "xx")], "sagg string, country string")
    found = sorted(
        (tuple(r) for r in lookup_first_element(lists, countries, "skills", "sagg").select("id", "country").collect()),
        key=repr,
    )
    assert found == sorted([(1, "br"), (1, "cl"), (2, None), (3, None), (4, None), (5, None)], key=repr)


def test_sort_and_limit(spark):
    values = [RNG.randint(0, 50) for _ in range(200)]
    df = spark.createDataFrame([(v,) for v in values], "v int").repartition(6)
    assert [r[0] for r in sort_rows(df, [F.col("v").desc()]).collect()] == sorted(values, reverse=True)
    assert [r[0] for r in limit_rows(df, 7, order_by=["v"]).collect()] == sorted(values)[:7]
    assert limit_rows(df, 7).count() == 7
