import datetime as dt
import random

from chronofeat.operators.sketches import heavy_hitters
from chronofeat.plans.feed_sketches import approx_users_per_day
from tests.conftest import raw_frame


def test_heavy_hitters_bounds(spark):
    rnd = random.Random(11)
    keys = ["hot"] * 3000 + ["warm"] * 300 + [f"u{rnd.randrange(5000)}" for _ in range(20000)]
    rnd.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "cpf string").repartition(8)
    n = len(keys)
    exact = {}
    for k in keys:
        exact[k] = exact.get(k, 0) + 1
    got = {r["cpf"]: r["approx_rows"] for r in heavy_hitters(df, "cpf").collect()}
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got
    for k, est in got.items():
        assert exact[k] >= 0.009 * n
        assert exact[k] - 0.001 * n <= est <= exact[k]


def test_approx_distinct_is_exact_for_small_days(spark):
    rows = [(f"o{i}", f"2024-01-0{1 + i % 3} 10:00:00", f"u{i % 57}", None) for i in range(600)]
    got = {r["order_date"].day: r["approx_users"] for r in approx_users_per_day(raw_frame(spark, rows)).collect()}
    exact = {}
    for _, t, u, _ in rows:
        exact.setdefault(int(t[8:10]), set()).add(u)
    assert got == {d: len(s) for d, s in exact.items()}
