"""Blocked running aggregates, approximate statistics and versioned tables
against brute force on small inputs built here."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import data_dir
from tradeflow.functions.parsing import parse_decimal
from tradeflow.sources.archive import ARCHIVE_OPTIONS, archive_rows, read_csv_archive
from tradeflow.operators import approx
from tradeflow.operators.scan import running_aggregate
from tradeflow.sources import store, tables


def test_running_aggregate_matches_plain_window(spark):
    rng = random.Random(7)
    rows = [("hot" if rng.random() < 0.6 else f"k{rng.randint(0, 5)}", i, rng.choice([None, rng.randint(0, 99)]))
            for i in range(400)]
    df = spark.createDataFrame(rows, "key string, o long, v long")
    block = F.floor(F.col("o") / 7)
    for how, agg in (("sum", F.sum), ("max", F.max)):
        for inclusive in (True, False):
            w = (Window.partitionBy("key").orderBy("o")
                 .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
            want = {(r["key"], r["o"]): r["x"] for r in df.withColumn("x", agg("v").over(w)).collect()}
            got = {(r["key"], r["o"]): r["x"] for r in
                   running_aggregate(df, ["key"], "o", "v", "x", block, how, inclusive).collect()}
            assert got == want, (how, inclusive)


def test_quantiles_within_rank_error(spark):
    trades = tables.trade_history(spark, data_dir("sf0.01"))
    got = {r["market"]: r for r in approx.approx_price_quantiles(trades).collect()}
    prices = {}
    for r in trades.where("price IS NOT NULL").select("market", "price").collect():
        prices.setdefault(r["market"], []).append(r["price"])
    assert set(got) == set(prices)
    for market, values in prices.items():
        n = len(values)
        assert got[market]["num_ops"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[market][col]
            assert v in values
            assert sum(1 for x in values if x <= v) >= (q - 0.01) * n
            assert sum(1 for x in values if x < v) <= (q + 0.01) * n


def test_distinct_levels_bounds(spark):
    rows = [("M", "BUY", Decimal(i % 50)) for i in range(1000)]
    rows += [("BIG", "SELL", Decimal(i) / 100) for i in range(20000)]
    df = spark.createDataFrame(rows, "market string, side string, price decimal(18,8)")
    got = {r["market"]: r["approx_levels"] for r in approx.approx_distinct_price_levels(df).collect()}
    assert got["M"] == 50
    assert abs(got["BIG"] - 20000) <= 0.05 * 20000


def test_misra_gries_merge_bound(spark):
    rng = random.Random(3)
    items = [rng.choice(["a"] * 30 + ["b"] * 20 + [f"x{i}" for i in range(50)]) for _ in range(3000)]
    exact = {}
    for it in items:
        exact[it] = exact.get(it, 0) + 1
    state = None
    for chunk in range(3):
        part = items[chunk * 1000:(chunk + 1) * 1000]
        df = spark.createDataFrame([("S", it, 1) for it in part], "op string, item string, n long")
        if state is not None:
            df = df.unionByName(state)
        state = approx.misra_gries_merge(df, ["op"], "item", "n", k=9).cache()
    est = {r["item"]: r["n"] for r in state.collect()}
    assert len(est) <= 9
    for it, c in exact.items():
        assert c - len(items) / 10 <= est.get(it, 0) <= c


def test_versioned_table_replace(spark, scratch):
    root = f"{scratch}/cursors"
    assert store.read_latest(spark, root) is None
    store.replace(spark, spark.createDataFrame([("A", 1)], "market string, v long"), root)
    store.replace(spark, spark.createDataFrame([("A", 2)], "market string, v long"), root)
    # A version written without its commit row (a failed run) is never read.
    spark.createDataFrame([("A", 99)], "market string, v long").write.parquet(f"{root}/v=3")
    assert [tuple(r) for r in store.read_latest(spark, root).collect()] == [("A", 2)]


def test_count_families_add_up(spark):
    from tradeflow.operators import activity
    trades = tables.trade_history(spark, data_dir("odd"))
    total = trades.count()
    by_market = activity.count_by_market(trades).agg(F.sum("num_operations")).first()[0]
    by_side = activity.count_by_side(trades).agg(F.sum("count_operation")).first()[0]
    by_pair = activity.count_by_market_side(trades).agg(F.sum("num_ops")).first()[0]
    null_sides = trades.where("side IS NULL").count()
    assert by_market == total
    assert by_side == by_pair == total - null_sides


def test_sketch_keeps_equally_frequent_items(spark):
    rows = spark.range(3000).select(F.lit("BUY").alias("op"), F.col("id").alias("item"), F.lit(1).alias("n"))
    kept = approx.misra_gries_merge(rows, ["op"], "item", "n", k=1000)
    assert kept.count() == 1000


def test_extreme_exponents_are_read_at_once(spark):
    df = spark.createDataFrame([("1e-10000000",), ("1e10000000",), ("9999999999.99999999",), ("5e-9",)], "t string")
    found = [r[0] for r in df.select(parse_decimal(F.col("t")).cast("string")).collect()]
    assert found == ["0E-8", None, "9999999999.99999999", "1E-8"] or found == [
        "0.00000000", None, "9999999999.99999999", "0.00000001"]


def test_archive_keeps_spaces_in_market_names(spark, scratch):
    trades = spark.sql("select ' A ' as market, 'BUY' as side, 1.5BD as price, 2BD as quantity, "
                       "timestamp '2024-01-01 00:00:00' as ts")
    archive_rows(trades).write.options(**ARCHIVE_OPTIONS).csv(f"{scratch}/archive")
    assert read_csv_archive(spark, f"{scratch}/archive").first()["market"] == " A "
