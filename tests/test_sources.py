"""Raw line parsers (accept / reject partition) and the plain-text round trip."""

import uuid

from kestrel.session import checkpoint_dir
from kestrel.sources.lines import (
    parse_geo_lines,
    parse_review_lines,
    parse_vector_lines,
    read_text_lines,
    skipped_vector_lines,
    write_text_lines,
)

# Lines below are made up for the tests, including the deliberately broken ones.
GEO = [
    (1, "1,win a prize,0,0"),
    (2, "0,hi, there,1,2"),
    (3, "0,short,1"),
    (4, "0,ok,1,2,extra"),
    (5, "11,double,3, 4 "),
    (6, ""),
    (7, "0,bad,NaN,1"),
    (8, "0,bad,1,-Infinity"),
    (9, "0,sci,1.5e+01,2"),
    (10, "0,trail,1,2,,"),
    (11, "0,hi, 5,6,7"),
]


def test_geo_lines(spark):
    acc, rej = parse_geo_lines(spark.createDataFrame(GEO, "line_id long, line string"))
    got = {r.line_id: (r.flag, r.text, r.x, r.y) for r in acc.collect()}
    assert got == {
        1: ("1", "win a prize", 0.0, 0.0),
        4: ("0", "ok", 1.0, 2.0),
        5: ("11", "double", 3.0, 4.0),
        9: ("0", "sci", 15.0, 2.0),
        10: ("0", "trail", 1.0, 2.0),
        11: ("0", "hi", 5.0, 6.0),
    }
    reasons = {r.line_id: r.reason for r in rej.collect()}
    assert reasons == {2: "number", 3: "fields", 6: "fields", 7: "number", 8: "number"}


REVIEWS = [
    (1, "Great film\t1"),
    (2, "bad\t0\r"),
    (3, "no tab"),
    (4, "two\ttabs\t1"),
    (5, "label two\t2"),
    (6, "x\t 1"),
    (7, "\t0"),
    (8, "third\t1\textra"),
    (9, "empty label\t"),
    (10, "pos\tpos"),
]


def test_review_lines(spark):
    acc, rej = parse_review_lines(spark.createDataFrame(REVIEWS, "line_id long, line string"))
    got = {r.line_id: (r.text, r.label) for r in acc.collect()}
    assert got == {1: ("Great film", 1), 2: ("bad", 0), 6: ("x", 1), 7: ("", 0), 8: ("third", 1)}
    assert sorted(r.line_id for r in rej.collect()) == [3, 4, 5, 9, 10]


VECTORS = [
    (1, "0 1:1 2:1"),
    (2, "  +1 1:9   2:3  "),
    (3, ""),
    (4, "# comment"),
    (5, "1 2:1 1:3"),
    (6, "1 0:1"),
    (7, "yes 1:1"),
    (8, "1 1:nan"),
    (9, "1 1:"),
    (10, "1 3:1 3:2"),
    (11, "0.0 4:0"),
    (12, "1"),
]


def test_vector_lines(spark):
    lines = spark.createDataFrame(VECTORS, "line_id long, line string")
    acc, rej = parse_vector_lines(lines)
    got = {r.line_id: (r.label, r.indices, r.values) for r in acc.collect()}
    assert got == {1: (0.0, [1, 2], [1.0, 1.0]), 2: (1.0, [1, 2], [9.0, 3.0]), 11: (0.0, [4], [0.0]), 12: (1.0, [], [])}
    assert sorted(r.line_id for r in rej.collect()) == [5, 6, 7, 8, 9, 10]
    assert sorted(r.line_id for r in skipped_vector_lines(lines).collect()) == [3, 4]


def test_text_round_trip_keeps_every_byte(spark):
    # Made-up lines with tabs, a trailing carriage return, emoji and empty lines.
    lines = ["plain", "tab\there", "cr at end\r", "", "emoji \U0001F600", "", "  spaced  "]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    path = f"{checkpoint_dir(spark)}/roundtrip-{uuid.uuid4().hex}"
    write_text_lines(df, path)
    back = sorted(r.line for r in read_text_lines(spark, path).collect())
    assert back == sorted(lines)


def test_libsvm_round_trip_through_spark_reader(spark, small_dir):
    from pyspark.ml.functions import vector_to_array

    from kestrel.sources.lines import read_libsvm, write_libsvm_lines
    from kestrel.sources.tables import read_table

    accepted, _ = parse_vector_lines(read_table(spark, small_dir, "vector_lines"))
    path = f"{checkpoint_dir(spark)}/libsvm-{uuid.uuid4().hex}"
    write_libsvm_lines(accepted, path)
    width = max(max(r.indices or [0]) for r in accepted.collect())
    back = read_libsvm(spark, path, width).select("label", vector_to_array("features").alias("dense")).collect()
    expected = []
    for r in accepted.collect():
        dense = [0.0] * width
        for i, v in zip(r.indices, r["values"]):
            dense[i - 1] = v
        expected.append((r.label, dense))
    assert sorted((r.label, list(r.dense)) for r in back) == sorted(expected)


def test_socket_reader_shape_without_connecting(spark):
    from kestrel.sources.socket import read_socket_lines, socket_feed

    # Building the streaming frame opens no connection; Spark connects only when a query starts.
    lines = read_socket_lines(spark, "localhost", 9999)
    assert lines.isStreaming
    assert [(f.name, f.dataType.simpleString()) for f in lines.schema.fields] == [("value", "string"), ("received_at", "timestamp")]
    assert socket_feed(spark, "localhost", 9999).columns == ["ts", "value"]
