"""Property checks against plain-Python models of the rules."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kestrel.functions.text import split_fields, tokens
from kestrel.operators.ordering import numbered_sort


def java_split(text: str | None, sep: str) -> list[str]:
    """Java's String.split with a one-character separator: trailing empty fields dropped."""
    if text is None:
        return []
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts if (parts or text == "") else []


TEXT = st.text(alphabet=st.sampled_from([" ", " ", "\t", "\r", "a", "B", "#", "@", "é", ",", "\U0001F600"]), max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=40))
def test_tokens_match_java_split(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, v string")
    got = {r.i: (r.t, r.f) for r in df.select("i", tokens("v").alias("t"), split_fields("v", ",").alias("f")).collect()}
    for i, t in enumerate(texts):
        expected_tokens = java_split(t, " ") if t is not None else []
        expected_fields = java_split(t, ",") if t is not None else []
        if t == "":
            expected_tokens, expected_fields = [""], [""]
        assert got[i] == (expected_tokens, expected_fields), repr(t)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True)), max_size=60), st.integers(1, 6))
def test_numbered_sort_is_an_ordered_permutation(spark, values, parts):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v double")
    rows = numbered_sort(df, [F.col("v").asc_nulls_first(), F.col("id")], partitions=parts).collect()
    assert [r.pos for r in rows] == list(range(1, len(values) + 1))

    def key(pair):
        i, v = pair
        if v is None:
            return (0, 0.0, i)
        if v != v:
            return (2, 0.0, i)
        return (1, v + 0.0, i)

    assert [r.id for r in rows] == [i for i, _ in sorted(enumerate(values), key=key)]


def geo_model(line: str):
    """Plain-Python acceptance rule for ``flag,text,x,y`` lines."""
    import math
    import re

    fields = java_split(line, ",") if line != "" else [""]
    if len(fields) < 4:
        return ("reject", "fields")
    out = []
    for f in fields[2:4]:
        s = f.strip("".join(chr(c) for c in range(0x21)))
        if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", s) or not math.isfinite(float(s)):
            return ("reject", "number")
        out.append(float(s))
    return ("accept", fields[0], fields[1], out[0], out[1])


PIECES = st.sampled_from(["1", "0", "11", " ", "\t", "\r", ",", "-", "+", ".", "5", "e", "E", "12.5", "NaN", "x", "1e999", "3"])


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(PIECES, max_size=12).map("".join), min_size=1, max_size=50))
def test_geo_parser_matches_the_rule(spark, lines):
    from kestrel.sources.lines import parse_geo_lines

    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id long, line string")
    accepted, rejected = parse_geo_lines(df)
    got = {r.line_id: ("accept", r.flag, r.text, r.x, r.y) for r in accepted.collect()}
    got.update({r.line_id: ("reject", r.reason) for r in rejected.collect()})
    for i, line in enumerate(lines):
        assert got[i] == geo_model(line), repr(line)


def libsvm_model(line: str):
    """Plain-Python rule for LIBSVM lines: skip, reject, or accept with parsed items."""
    import math
    import re

    dec = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
    t = line.strip("".join(chr(c) for c in range(0x21)))
    if t == "" or t.startswith("#"):
        return ("skip",)
    items = [x for x in t.split(" ") if x != ""]
    if not re.fullmatch(dec, items[0]) or not math.isfinite(float(items[0])):
        return ("reject",)
    idx, val = [], []
    for item in items[1:]:
        m = re.fullmatch(r"([0-9]+):(" + dec + ")", item)
        if not m or int(m.group(1)) < 1 or int(m.group(1)) > 2**31 - 1 or not math.isfinite(float(m.group(2))):
            return ("reject",)
        idx.append(int(m.group(1)))
        val.append(float(m.group(2)))
    if any(b <= a for a, b in zip(idx, idx[1:])):
        return ("reject",)
    return ("accept", float(items[0]), idx, val)


VEC_PIECES = st.sampled_from(["1", "0", "+1", "2", " ", "  ", "\t", ":", "3:1.5", "2:4", "1:2", "0:1", "nan", "#", "yes", "5:", "1e999", "\r"])


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(VEC_PIECES, max_size=8).map("".join), min_size=1, max_size=50))
def test_libsvm_parser_matches_the_rule(spark, lines):
    from kestrel.sources.lines import parse_vector_lines, skipped_vector_lines

    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id long, line string")
    accepted, rejected = parse_vector_lines(df)
    got = {r.line_id: ("accept", r.label, r.indices, r["values"]) for r in accepted.collect()}
    got.update({r.line_id: ("reject",) for r in rejected.collect()})
    got.update({r.line_id: ("skip",) for r in skipped_vector_lines(df).collect()})
    for i, line in enumerate(lines):
        assert got[i] == libsvm_model(line), repr(line)


def review_model(line: str):
    fields = java_split(line, "\t") if line != "" else [""]
    if len(fields) < 2:
        return ("reject",)
    label = fields[1].strip("".join(chr(c) for c in range(0x21)))
    if label not in ("0", "1"):
        return ("reject",)
    return ("accept", fields[0], int(label))


REVIEW_PIECES = st.sampled_from(["good", " ", "\t", "\r", "0", "1", "2", "-1", "pos", "é", "\U0001F600", "a b"])


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(REVIEW_PIECES, max_size=8).map("".join), min_size=1, max_size=50))
def test_review_parser_matches_the_rule(spark, lines):
    from kestrel.sources.lines import parse_review_lines

    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id long, line string")
    accepted, rejected = parse_review_lines(df)
    got = {r.line_id: ("accept", r.text, r.label) for r in accepted.collect()}
    got.update({r.line_id: ("reject",) for r in rejected.collect()})
    for i, line in enumerate(lines):
        assert got[i] == review_model(line), repr(line)
