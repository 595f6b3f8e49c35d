import datetime as dt

from pyspark.sql import functions as F

from herdbook.functions.costs import distinct_shares
from herdbook.functions.ordering import assign_pair_keys, number_rows
from herdbook.functions.text import dose_amount, is_alphabetic, is_blank, is_measure, iso_day, plain_decimal
from herdbook.plans.ingest import clustered
from tests.builders import D, ranch


def test_number_rows_is_consecutive_across_partitions(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k")).repartition(7)
    rows = number_rows(df, ["k"]).collect()
    assert sorted((r.position, r.k) for r in rows) == [(i + 1, i) for i in range(1000)]


def test_number_rows_keeps_order_with_ties_broken_by_key(spark):
    df = spark.createDataFrame([("b", 2), ("a", 3), ("b", 1), ("a", 1)], "name string, id long").repartition(3)
    got = [(r.position, r.name, r.id) for r in number_rows(df, ["name", "id"]).orderBy("position").collect()]
    assert got == [(1, "a", 1), (2, "a", 3), (3, "b", 1), (4, "b", 2)]


def _shuffles(df) -> int:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("Initial Plan")[0].count(" Exchange ")


def test_pairs_are_keyed_in_order_without_a_shuffle(spark):
    events = spark.createDataFrame([(7, "b"), (None, "a"), (9, "c")], "seq long, what string")
    herd = spark.range(300).select((F.col("id") * 7 % 300).alias("k"), (F.col("id") % 9).alias("since")).repartition(5)
    some = F.col("seq").isNull() | (F.col("since") < F.col("seq"))
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    try:
        pairs = assign_pair_keys(events, herd, "k", "key", 100, some)
        assert _shuffles(pairs) == 0
        got = sorted((r.key, r.what, r.k) for r in pairs.collect())
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    since = {i * 7 % 300: i % 9 for i in range(300)}
    known = [(what, k) for what, upto in (("a", 9), ("b", 7), ("c", 9)) for k in range(300) if since[k] < upto]
    assert got == [(key, *pair) for key, pair in enumerate(known, 101)]


# Made-up shares of 20 animals: every one delivered twice, in different partitions.
def _shares(spark):
    rows = [(k, float(k % 7), 1.0, D(f"2024-01-{1 + k % 9:02}"), 1 + k % 2, k % 20) for k in range(500)]
    return ranch(spark, feedings=rows + rows).feedings.repartition(5)


def test_copies_are_dropped_while_rows_are_numbered(spark):
    shares = _shares(spark).select("fed_on", "feeding_id", "cost")
    rows = number_rows(shares, ["fed_on", "feeding_id"], distinct=False).collect()
    known = sorted(D(f"2024-01-{1 + k % 9:02}").toordinal() * 1000 + k for k in range(500))
    assert sorted((r.position, r.fed_on.toordinal() * 1000 + r.feeding_id) for r in rows) == list(enumerate(known, 1))


def test_shares_dealt_by_animal_are_grouped_without_another_shuffle(spark):
    feedings = _shares(spark).localCheckpoint()
    per_animal = distinct_shares(feedings, "animal_id", "quantity_kg", dealt_by="animal_id").groupBy("animal_id").agg(
        F.count("*").alias("n"), F.sum("quantity_kg").alias("kg"))
    assert {(r.animal_id, r.n, r.kg) for r in per_animal.collect()} == {
        (a, 25, sum(float(k % 7) for k in range(a, 500, 20))) for a in range(20)}
    assert _shuffles(per_animal) == 1


def test_clustering_collapses_equal_rows_in_the_same_shuffle(spark):
    feedings = _shares(spark).localCheckpoint()
    kept = clustered("feedings", feedings, distinct=True)
    assert sorted(kept.collect()) == sorted(feedings.distinct().collect())
    assert _shuffles(kept) == 1


def test_dose_amount(spark):
    doses = ["10 ml", "10  ml", "4", "5ml", " 3 ml", "2,5 ml", "dos ml", "", "-1.5 ml", "1e400 ml", ".5 ml", None]
    df = spark.createDataFrame([(d,) for d in doses], "dose string")
    got = [r.a for r in df.select(dose_amount("dose").alias("a")).collect()]
    assert got == [10.0, 10.0, 4.0, None, None, None, None, None, -1.5, None, 0.5, None]


def test_text_checks(spark):
    values = ["Ñandú", "Luna Llena", "", "  ", None, "abc1", "1.2.3", "1.5", "0.9", "١٢", "NaN"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(is_alphabetic("v").alias("a"), is_blank("v").alias("b"), is_measure("v").alias("m"),
                    plain_decimal("v").alias("d")).collect()
    assert [r.a for r in got] == [True, False, False, False, False, False, False, False, False, False, True]
    assert [r.b for r in got] == [False, False, True, True, True, False, False, False, False, False, False]
    assert [r.m for r in got] == [False, False, False, False, False, False, False, True, False, False, False]
    assert [r.d for r in got][7:9] == [1.5, 0.9]
    assert [r.d for r in got][9:] == [None, None]


def test_iso_day_needs_a_real_day(spark):
    values = ["2024-06-15", "2024-02-30", "2024-6-15", "15/06/2024", "2024-02-29 ", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.d for r in df.select(iso_day("v").alias("d")).collect()]
    assert got == [dt.date(2024, 6, 15), None, None, None, None, None]


def test_shown_values(spark):
    from herdbook.functions.display import long_date, measure, money, or_placeholder
    df = spark.createDataFrame([(1234.5, 0.125, dt.date(2024, 6, 15), ""), (-1234567.875, 2.5, dt.date(2024, 1, 5), "ok"), (-0.001, None, None, None)],
                               "amount double, w double, d date, note string")
    got = [tuple(r) for r in df.select(money("amount"), measure("w", "kg"), long_date("d"), or_placeholder("note", "-")).collect()]
    assert got == [("C$ 1,234.50", "0.13 kg", "15 de June 2024", "-"), ("C$ -1,234,567.88", "2.50 kg", "05 de January 2024", "ok"),
                   ("C$ 0.00", None, None, "-")]


def test_positive_digits_have_no_upper_bound(spark):
    from herdbook.functions.text import is_positive_digits
    values = ["1", "0", "000", "007", "123456789012345678901234567890", "-1", "1.0", "١", "", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.p for r in df.select(is_positive_digits("v").alias("p")).collect()]
    assert got == [True, False, False, True, True, False, False, False, False, False]


def test_number_rows_property(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    pairs = st.tuples(st.integers(0, 5), st.integers(0, 10 ** 6))

    @settings(max_examples=8, deadline=None)
    @given(st.lists(pairs, min_size=1, max_size=300, unique_by=lambda x: x[1]), st.integers(1, 9))
    def check(rows, parts):
        df = spark.createDataFrame(rows, "g long, k long").repartition(parts)
        got = [(r.position, r.g, r.k) for r in number_rows(df, ["g", "k"]).collect()]
        want = [(i + 1, g, k) for i, (g, k) in enumerate(sorted(rows))]
        assert sorted(got) == want

    check()
