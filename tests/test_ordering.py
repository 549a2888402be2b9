"""Distributed sorts with positions, UTF-16 order and comparator-driven array sorts."""

from pyspark.sql import functions as F

from kestrel.operators.ordering import numbered_sort, sort_array_by, utf16_key

# Made up for the test: repeated, empty, capital and accented names; repeated and negative numbers.
NAMES = ["teal", "", "Umber", "teal", "sienna", "Zinc", "écru", "umber", "rust"]
NUMBERS = [4.5, -2.0, 4.5, 0.25, 7000.0, -0.5, 12.0]


def test_sorts_the_names_with_positions(spark):
    df = spark.createDataFrame([(i, n) for i, n in enumerate(NAMES)], "id long, v string")
    got = numbered_sort(df, [F.col("v"), F.col("id")], partitions=3).orderBy("pos").collect()
    assert [r.v for r in got] == sorted(NAMES)
    assert [r.pos for r in got] == list(range(1, len(NAMES) + 1))


def test_sorts_the_numbers_with_positions(spark):
    df = spark.createDataFrame([(i, float(n)) for i, n in enumerate(NUMBERS)], "id long, v double")
    got = numbered_sort(df, [F.col("v"), F.col("id")], partitions=4).orderBy("pos").collect()
    assert [r.v for r in got] == sorted(float(n) for n in NUMBERS)


def test_odd_values_and_sizes(spark):
    values = [None, float("nan"), -0.0, 0.0, float("inf"), float("-inf"), 1e300, -3.5, 2.0, 2.0, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v double")
    got = numbered_sort(df, [F.col("v").asc_nulls_first(), F.col("id")], partitions=5).orderBy("pos").collect()
    ids = [r.id for r in got]
    # nulls, -inf, -3.5, -0.0 and 0.0 as equals (by id), 2.0 twice, 1e300, inf, NaN last
    assert ids == [0, 10, 5, 7, 2, 3, 8, 9, 6, 4, 1]
    for n in (0, 1, 3, 17):
        small = spark.createDataFrame([(i, (i * 7) % 5) for i in range(n)], "id long, v long")
        got = numbered_sort(small, [F.col("v"), F.col("id")], partitions=3).orderBy("pos").collect()
        assert [r.pos for r in got] == list(range(1, n + 1))
        assert [(r.v, r.id) for r in got] == sorted((r.v, r.id) for r in small.collect())


def test_utf16_order_puts_supplementary_characters_before_fullwidth(spark):
    words = ["～", "\U0001F600", "a", "B", "é", "é"]
    df = spark.createDataFrame([(i, w) for i, w in enumerate(words)], "id long, name string")
    by_utf16 = [r.name for r in numbered_sort(df.withColumn("k", utf16_key("name")), [F.col("k"), F.col("id")]).orderBy("pos").collect()]
    assert by_utf16 == sorted(words, key=lambda s: s.encode("utf-16-be"))
    by_code_point = [r.name for r in numbered_sort(df, [F.col("name"), F.col("id")]).orderBy("pos").collect()]
    assert by_code_point == sorted(words)
    assert by_utf16.index("\U0001F600") < by_utf16.index("～")
    assert by_code_point.index("\U0001F600") > by_code_point.index("～")


def test_array_sort_with_a_greater_only_comparator(spark):
    rows = [(1, ["b", None, "a", "B", "a"]), (2, None), (3, [])]
    df = spark.createDataFrame(rows, "id long, p array<string>")
    got = {r.id: r.s for r in df.select("id", sort_array_by("p", lambda a, b: a > b).alias("s")).collect()}
    assert got == {1: ["B", "a", "a", "b", None], 2: None, 3: []}
    descending = df.select("id", sort_array_by("p", lambda a, b: a < b).alias("s")).where("id = 1").first().s
    assert descending == ["b", "a", "a", "B", None]


def test_sorted_rows_lie_in_several_partitions_in_order(spark):
    df = spark.range(4000).select((F.col("id") * 37 % 1009).alias("v"), "id")
    rows = numbered_sort(df, [F.col("v"), F.col("id")], partitions=5).withColumn("part", F.spark_partition_id())
    spans = rows.groupBy("part").agg(F.min("pos").alias("lo"), F.max("pos").alias("hi"), F.count("*").alias("n")).orderBy("lo").collect()
    assert len(spans) == 5 and max(s.n for s in spans) < 2000
    assert all(s.hi - s.lo + 1 == s.n for s in spans)
