"""Feature series and forecasting models on planted signals."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from brewfleet.operators import features, forecast


def test_mlp_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    forward, gradient = forecast._network(7, 4)
    w = rng.normal(size=forecast.mlp_size(7, 4))
    x, y = rng.normal(size=(20, 7)), rng.normal(size=20)
    g, _ = gradient(w, x, y)
    eps = 1e-6
    for i in range(0, w.size, 5):
        d = np.zeros_like(w)
        d[i] = eps
        num = (0.5 * ((forward(w + d, x) - y) ** 2).sum() - 0.5 * ((forward(w - d, x) - y) ** 2).sum()) / (2 * eps)
        assert abs(num - g[i]) < 1e-5 * max(1.0, abs(num))


def test_rprop_step_signs():
    w, prev, step = np.zeros(3), np.array([1.0, -1.0, 0.0]), np.full(3, 0.1)
    w2, g2, s2 = forecast.rprop_step(w, np.array([2.0, 3.0, -1.0]), prev, step)
    assert np.allclose(s2, [0.12, 0.05, 0.1]) and np.allclose(w2, [-0.12, 0.0, 0.1]) and g2[1] == 0


def _planted(spark, n=3000, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.uniform(0, 1, size=(n, 7))
    y = np.round(6 * x[:, 0] + 2 * x[:, 5] + rng.normal(0, 0.3, n)).clip(0)
    start = dt.datetime(2024, 1, 1)
    rows = [(1, start + dt.timedelta(hours=i), "train" if i < 0.8 * n else "test", int(y[i]),
             *map(float, x[i])) for i in range(n)]
    cols = "machine_id int, bucket_start timestamp_ntz, split string, product_count bigint, " + \
        ", ".join(f"{c} double" for c in forecast.SCALED)
    return spark.createDataFrame(rows, cols), x, y


def test_linear_is_ordinary_least_squares(spark, tmp_folder):
    df, x, y = _planted(spark)
    pred = forecast.forecast_linear(df, f"{tmp_folder}/linear").orderBy("bucket_start").collect()
    n_train = int(0.8 * len(y))
    a = np.c_[np.ones(n_train), x[:n_train]]
    coef = np.linalg.lstsq(a, y[:n_train], rcond=None)[0]
    expect = np.c_[np.ones(len(y) - n_train), x[n_train:]] @ coef
    assert np.allclose([r["predicted"] for r in pred], expect, atol=1e-6)
    assert PipelineModel.load(f"{tmp_folder}/linear") is not None


def test_linear_reads_the_training_hours_once(spark, tmp_folder):
    read = spark.sparkContext.accumulator(0)

    def count(drinks):
        read.add(1)
        return drinks

    df, _, _ = _planted(spark, n=200)
    counted = df.where("split = 'train'").localCheckpoint().withColumn("product_count", F.udf(count, "long")("product_count"))
    forecast.forecast_linear(counted, f"{tmp_folder}/linear")
    assert read.value == 160


@pytest.mark.parametrize("model", ["tree", "forest", "mlp"])
def test_models_learn_a_planted_signal(spark, tmp_folder, model):
    df, _, y = _planted(spark)
    if model == "tree":
        p = forecast.forecast_tree(df, f"{tmp_folder}/m")
    elif model == "forest":
        p = forecast.forecast_forest(df, f"{tmp_folder}/m")
    else:
        p = forecast.forecast_mlp(spark, df, f"{tmp_folder}/m", epochs=40)
    r = p.agg(F.sqrt(F.avg((F.col("predicted") - F.col("actual")) ** 2)).alias("rmse"),
              F.min("predicted").alias("lo")).first()
    constant = float(np.sqrt(((y[int(0.8 * len(y)):] - y[: int(0.8 * len(y))].mean()) ** 2).mean()))
    assert r["lo"] >= 0 and r["rmse"] < 0.6 * constant
    again = (forecast.forecast_tree(df, f"{tmp_folder}/m2") if model == "tree" else
             forecast.forecast_forest(df, f"{tmp_folder}/m2") if model == "forest" else
             forecast.forecast_mlp(spark, df, f"{tmp_folder}/m2", epochs=40))
    assert sorted(p.collect()) == sorted(again.collect())


def test_compare_models_picks_one(spark):
    rows = [("a", 1, 1.0), ("a", 2, 2.0), ("b", 1, 2.0), ("b", 2, 1.0), ("c", 1, 1.0), ("c", 2, 2.0)]
    preds = {}
    for name in ("a", "b", "c"):
        preds[name] = spark.createDataFrame([(1, None, y, p) for m, y, p in rows if m == name],
                                            "machine_id int, bucket_start timestamp_ntz, actual bigint, predicted double")
    out = {r["model"]: r for r in forecast.compare_models(preds).collect()}
    assert [m for m, r in out.items() if r["best"]] == ["a"]
    assert out["a"]["r2"] == 1.0 and out["b"]["rmse"] == 1.0 and out["b"]["mae"] == 1.0


def test_fill_gaps_and_lags(spark):
    t = dt.datetime(2024, 1, 1, 0)
    aligned = spark.createDataFrame(
        [(1, t, 2, 0, 0, 0, 20.0), (1, t + dt.timedelta(hours=3), 1, 1, 0, 0, None),
         (1, t + dt.timedelta(hours=4), 0, 0, 1, 0, 30.0)],
        "machine_id int, bucket_start timestamp_ntz, product_count bigint, rinse_count bigint, "
        "cleaning_count bigint, info_count bigint, ext_time_mean double")
    dense = features.fill_gaps(aligned).orderBy("bucket_start").collect()
    assert [r["product_count"] for r in dense] == [2, 0, 0, 1, 0]
    assert [r["filled"] for r in dense] == [False, True, True, False, False]
    assert [r["ext_time_mean"] for r in dense] == [20.0, 20.0, 20.0, 20.0, 30.0]
    lagged = features.lag_features(features.fill_gaps(aligned)).orderBy("bucket_start").collect()
    assert len(lagged) == 2
    assert (lagged[0]["product_count_lag1"], lagged[0]["product_count_lag3"]) == (0, 2)
    assert lagged[1]["rinse_count_lag1"] == 1 and lagged[1]["weekday"] == 1


def test_target_models_beat_lag1_on_training_rows(spark, tmp_folder):
    rng = np.random.default_rng(5)
    t = dt.datetime(2024, 1, 1)
    rows = []
    for m in (1, 2):
        for h in range(600):
            busy = 1.5 if 8 <= (h % 24) <= 18 else 0.1
            rows.append((m, t + dt.timedelta(hours=h), int(rng.poisson(busy)), int(rng.poisson(0.3)),
                         int(rng.poisson(0.05)), 0, None))
    aligned = spark.createDataFrame(rows, "machine_id int, bucket_start timestamp_ntz, product_count bigint, "
                                          "rinse_count bigint, cleaning_count bigint, info_count bigint, "
                                          "ext_time_mean double")
    dense = features.fill_gaps(aligned)
    lagged = features.lag_features(dense, extra_lag_columns=("cleaning_count", "rinse_count"))
    paths = forecast.train_target_models(lagged, tmp_folder)
    for r in forecast.training_mae(lagged, paths).collect():
        assert r["model_mae"] <= r["lag1_mae"], r
    nxt = forecast.score_targets(forecast.next_hour_features(dense), paths).collect()
    assert {(r["machine_id"], r["target"]) for r in nxt} == {(m, t) for m in (1, 2) for t in forecast.TARGETS}
    assert all(r["bucket_start"] == t + dt.timedelta(hours=600) and r["prediction"] >= 0 for r in nxt)
    pub = forecast.publish(forecast.score_targets(forecast.next_hour_features(dense), paths)).collect()
    import json
    for r in pub:
        j = json.loads(r["json"])
        assert j["machine_id"] == r["machine_id"] and j["products"] == r["predicted_products"]
        assert j["bucket_start"] == r["bucket_start"].strftime("%Y-%m-%d %H:%M:%S")


def test_split_and_scaling_laws(spark):
    t = dt.datetime(2024, 1, 1)
    rng = np.random.default_rng(9)
    rows = [(m, t + dt.timedelta(hours=h), int(rng.poisson(1.0)), int(rng.poisson(0.2)), 0, 0, None)
            for m in (1, 2) for h in range(200)]
    aligned = spark.createDataFrame(rows, "machine_id int, bucket_start timestamp_ntz, product_count bigint, "
                                          "rinse_count bigint, cleaning_count bigint, info_count bigint, "
                                          "ext_time_mean double")
    lagged = features.lag_features(features.fill_gaps(aligned))
    split = features.split_series(lagged, features.split_cutoff(lagged))
    r = split.groupBy("split").agg(F.min("bucket_start").alias("lo"), F.max("bucket_start").alias("hi"))
    b = {x["split"]: x for x in r.collect()}
    assert b["train"]["hi"] < b["test"]["lo"]
    ranges = features.fit_min_max(split)
    scaled = features.apply_min_max(split, ranges)
    train = scaled.filter(F.col("split") == "train")
    for p in features.PREDICTORS:
        lo, hi = ranges[p]
        got = train.agg(F.min(f"{p}_s"), F.max(f"{p}_s")).first()
        if hi == lo:
            assert (got[0], got[1]) == (0.0, 0.0)
        else:
            assert (got[0], got[1]) == (0.0, 1.0)
            back = scaled.join(split, ["machine_id", "bucket_start"]).select(
                (features.inverse_min_max(F.col(f"{p}_s"), lo, hi) - F.col(p)).alias("d"))
            assert back.agg(F.max(F.abs("d"))).first()[0] < 1e-9


def test_compare_models_on_constant_hours(spark):
    still = spark.createDataFrame([(0.0, 0.0), (0.0, 1.0)], "actual double, predicted double")
    assert forecast.compare_models({"still": still}).first()["r2"] is None


def test_five_minute_lags_stand_for_the_whole_series(spark):
    t0 = dt.datetime(2024, 1, 5, 10)
    # Made-up drinks: (machine, bucket number, count, water).
    drinks = [(1, 0, 2, 200), (1, 1, 1, 50), (1, 9, 4, 400), (2, 3, 1, 10)]
    buckets = spark.createDataFrame([(m, t0 + dt.timedelta(minutes=5 * b), n, w) for m, b, n, w in drinks],
                                    "machine_id int, bucket_start timestamp_ntz, product_count long, water_qnty_sum long")
    lags = forecast.five_minute_lags(buckets)
    count = {(m, b): n for m, b, n, _ in drinks}
    expected = Counter()
    for m, first, last in ((1, 0, 9), (2, 3, 3)):
        for b in range(first, last + 1):
            expected[tuple(float(count.get((m, b - k), 0)) for k in range(4))] += 1
    got = Counter()
    cols = ["product_count", *[f"product_count_lag{k}" for k in (1, 2, 3)]]
    for r in forecast.five_minute_training(buckets, lags).collect():
        got[tuple(r[c] for c in cols)] += int(r["weight"])
    assert got == expected
    following = {r["machine_id"]: r for r in lags.where("is_next").collect()}
    assert following[1]["bucket_start"] == t0 + dt.timedelta(minutes=50)
    assert [following[1][f"water_qnty_sum_lag{k}"] for k in (1, 2, 3)] == [400.0, 0.0, 0.0]


def test_dense_series_join_nothing(spark):
    t = dt.datetime(2024, 1, 1)
    aligned = spark.createDataFrame(
        [(1, t, 2, 0, 0, 0, 20.0), (1, t + dt.timedelta(hours=30), 1, 1, 0, 0, None)],
        "machine_id int, bucket_start timestamp_ntz, product_count bigint, rinse_count bigint, "
        "cleaning_count bigint, info_count bigint, ext_time_mean double")
    dense = features.fill_gaps(aligned)
    assert dense.count() == 31
    assert "Join" not in dense._jdf.queryExecution().executedPlan().toString()


def test_lags_equal_those_of_the_whole_series_without_sorting_it(spark):
    rng = np.random.default_rng(4)
    t = dt.datetime(1969, 12, 30, 22)
    events = {m: {int(h): tuple(map(int, rng.integers(0, 4, 3))) for h in rng.choice(90, 40, replace=False)} for m in (1, 2)}
    aligned = spark.createDataFrame(
        [(m, t + dt.timedelta(hours=h), p, r, c, 0, None) for m, hours in events.items() for h, (p, r, c) in hours.items()],
        "machine_id int, bucket_start timestamp_ntz, product_count bigint, rinse_count bigint, "
        "cleaning_count bigint, info_count bigint, ext_time_mean double")
    lagged = features.lag_features(features.fill_gaps(aligned), extra_lag_columns=("cleaning_count", "rinse_count"))
    expected = {}
    for m, hours in events.items():
        for h in range(min(hours) + 3, max(hours) + 1):
            at = t + dt.timedelta(hours=h)
            expected[m, at] = (at.hour, at.isoweekday(), *[hours.get(h - k, (0, 0, 0)) for k in range(4)])
    got = {(r["machine_id"], r["bucket_start"]): (r["hour_of_day"], r["weekday"], *[
        tuple(r[f"{c}_count_lag{k}" if k else f"{c}_count"] for c in ("product", "rinse", "cleaning")) for k in range(4)])
        for r in lagged.collect()}
    assert got == expected and lagged.count() == len(expected)
    after_filling = lagged._jdf.queryExecution().executedPlan().toString().split("Generate")[0]
    assert "Window" not in after_filling and "Sort" not in after_filling


def test_equal_hours_train_as_one_weighted_row(spark, tmp_folder):
    t = dt.datetime(2024, 1, 1)
    quiet = [(1, t + dt.timedelta(hours=h), "train", 0, *[0.0] * 7) for h in range(500)]
    busy = [(1, t + dt.timedelta(hours=500 + h), "train", 3, *[1.0] * 7) for h in range(40)]
    cols = "machine_id int, bucket_start timestamp_ntz, split string, product_count bigint, " + \
        ", ".join(f"{c} double" for c in forecast.SCALED)
    rows = spark.createDataFrame(quiet + busy, cols)
    kept = forecast.distinct_hours(rows, [*forecast.SCALED, "product_count"]).collect()
    assert {(r["product_count"], r["weight"]) for r in kept} == {(0, 500.0), (3, 40.0)} and len(kept) == 2
    dealt = forecast.distinct_hours(rows, ["product_count"], blocks=8)
    assert dealt.groupBy("product_count").agg(F.sum("weight").alias("n")).orderBy("n").collect() == [(3, 40.0), (0, 500.0)]
    # Leaves are measured in hours: 40 hours are enough for one of 40, not of 41.
    hours = forecast.distinct_hours(rows, [*forecast.SCALED, "product_count"])
    for least, leaves in ((40, 2), (41, 1)):
        tree = forecast.DecisionTreeRegressor(featuresCol="features", labelCol="product_count", weightCol="weight")
        model = forecast.Pipeline(stages=[forecast._assembler(forecast.SCALED), forecast._least_hours(tree, hours, least)]).fit(hours)
        assert (model.stages[-1].numNodes + 1) // 2 == leaves


def test_compare_models_runs_each_model_once(spark):
    read = spark.sparkContext.accumulator(0)

    def predict(x):
        read.add(1)
        return float(x)

    rows = spark.createDataFrame([(1.0,), (2.0,), (4.0,)], "actual double")
    predicted = rows.select("actual", F.udf(predict, "double")("actual").alias("predicted"))
    assert forecast.compare_models({"same": predicted}).first()["r2"] == 1.0
    assert read.value == 3
