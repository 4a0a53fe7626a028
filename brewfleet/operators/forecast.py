"""One-hour-ahead forecasts of each machine's drinks, and their comparison.

Linear regression, a regression tree and a random forest are MLlib
estimators.  The multilayer perceptron has no MLlib regressor, so it is
trained here by resilient back-propagation (RProp; Riedmiller and Braun,
1993): every epoch is one Spark job in which each task sums the squared-error
gradient of its partition with NumPy, and only those per-task sums (one small
vector per task) reach the Spark driver.  Weight steps follow the sign of the
full-batch gradient.

Most machine-hours look alike, so models are trained on the distinct rows, each
weighted by the hours it stands for: every training hour counts, and the work of
a fit grows with what differs between hours.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewfleet.functions.values import before_second, epoch_seconds
from brewfleet.operators.features import PREDICTORS

SCALED = [f"{p}_s" for p in PREDICTORS]

# Tree, forest and perceptron forecast whole drinks: the regression output is
# rounded to the nearest count (never negative).  Most machine-hours hold no
# drink, and a fractional forecast there costs squared error on every quiet hour.


# Parts of the distinct training rows; a fixed number, so that a seed draws the same rows on every run.
TRAINING_PARTS = 16


def distinct_hours(rows: DataFrame, columns: list[str], blocks: int = 1) -> DataFrame:
    """The distinct values of some columns with their number of rows as ``weight``, in a fixed order.

    blocks: deal equal rows of a table with machine_id over so many rows, for models that resample them.
    """
    keys = [F.col(c) for c in columns]
    if blocks > 1:
        keys.append(F.pmod(F.xxhash64("machine_id", "bucket_start"), F.lit(blocks)).alias("_block"))
    out = rows.groupBy(*keys).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    order = [c for c in out.columns if c != "weight"]
    return out.repartition(TRAINING_PARTS, *order).sortWithinPartitions(*order).drop("_block")


def _least_hours(tree, rows: DataFrame, least: int):
    """The tree estimator with at least so many hours in every leaf, counted by weight."""
    total = rows.agg(F.sum("weight")).first()[0] or 1.0
    return tree.copy({tree.minWeightFractionPerNode: min((least - 0.5) / total, 0.49)})


def _assembler(cols: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=cols, outputCol="features")


def _predictions(model: PipelineModel, test: DataFrame, whole: bool) -> DataFrame:
    """Test-row predictions; whole=True forecasts whole drinks (rounded, never negative)."""
    return model.transform(test).select("machine_id", "bucket_start", F.col("product_count").alias("actual"),
                                        _forecast(whole).alias("predicted"))


def fit_and_predict(estimator, train: DataFrame, scaled: DataFrame, model_path: str, whole: bool) -> DataFrame:
    """Fit on weighted train rows only, store the model, predict the test rows."""
    model = Pipeline(stages=[_assembler(SCALED), estimator]).fit(train)
    model.write().overwrite().save(model_path)
    return _predictions(model, scaled.filter(F.col("split") == "test"), whole)


def forecast_linear(scaled: DataFrame, model_path: str) -> DataFrame:
    est = LinearRegression(featuresCol="features", labelCol="product_count", regParam=0.0,
                           elasticNetParam=0.0, fitIntercept=True, solver="normal",
                           standardization=False, weightCol="weight")
    # A fit reads its rows three times, so the distinct ones are kept in executor memory (spilling to disk).
    train = distinct_hours(scaled.filter(F.col("split") == "train"), [*SCALED, "product_count"]).persist()
    out = fit_and_predict(est, train, scaled, model_path, whole=False)
    train.unpersist()
    return out


def _forecast(whole: bool):
    """The forecast from a model's output; whole=True forecasts whole drinks (rounded, never negative)."""
    p = F.col("prediction")
    return (F.greatest(F.round(p), F.lit(0.0)) if whole else p).cast("double")


def _rmse(model: PipelineModel, rows: DataFrame, whole: bool) -> float:
    error = (_forecast(whole) - F.col("product_count")) ** 2
    r = model.transform(rows).agg(F.sqrt(F.try_divide(F.sum(error * F.col("weight")), F.sum("weight")))).first()[0]
    return float("inf") if r is None else float(r)


def select_and_fit(make, grid: list[dict], scaled: DataFrame, model_path: str, least: int,
                   blocks: int = 1, whole: bool = True, valid_share: float = 0.2) -> DataFrame:
    """Pick hyperparameters on a validation window, refit on all train rows, predict test.

    The validation window is the last ``valid_share`` of the training time span,
    so the choice never looks at test rows.  Each candidate is fitted on the
    earlier training rows and scored by validation RMSE; ties keep the earlier
    (simpler) candidate.  least: hours in every leaf.  blocks: see ``distinct_hours``.
    """
    train = scaled.filter(F.col("split") == "train")
    t = F.col("bucket_start")
    lo, hi = train.agg(F.min(t).alias("lo"), F.max(t).alias("hi")).select(
        epoch_seconds(F.col("lo")), epoch_seconds(F.col("hi"))).first()
    cut = float(lo) + (1.0 - valid_share) * (float(hi) - float(lo))
    # Every candidate reads the distinct rows, so they are kept in executor memory (spilling to disk).
    hours = distinct_hours(train.withColumn("_early", before_second(t, cut)), [*SCALED, "product_count", "_early"], blocks).persist()
    inner, valid = hours.filter("_early"), hours.filter("not _early")
    best, best_rmse = grid[0], float("inf")
    for params in grid:
        model = Pipeline(stages=[_assembler(SCALED), _least_hours(make(**params), inner, least)]).fit(inner)
        r = _rmse(model, valid, whole)
        if r < best_rmse:
            best, best_rmse = params, r
    out = fit_and_predict(_least_hours(make(**best), hours, least), hours, scaled, model_path, whole)
    hours.unpersist()
    return out


TREE_GRID = [{"maxDepth": d} for d in (0, 1, 2, 3, 4, 6)]
FOREST_GRID = [{"maxDepth": d} for d in (0, 1, 2, 4, 6)]


def forecast_tree(scaled: DataFrame, model_path: str, seed: int = 7) -> DataFrame:
    def make(maxDepth: int):
        return DecisionTreeRegressor(featuresCol="features", labelCol="product_count",
                                     maxDepth=maxDepth, weightCol="weight", seed=seed)
    return select_and_fit(make, TREE_GRID, scaled, model_path, least=20)


def forecast_forest(scaled: DataFrame, model_path: str, seed: int = 7) -> DataFrame:
    def make(maxDepth: int):
        return RandomForestRegressor(featuresCol="features", labelCol="product_count", numTrees=30,
                                     maxDepth=maxDepth, weightCol="weight", subsamplingRate=0.8,
                                     featureSubsetStrategy="onethird", seed=seed)
    return select_and_fit(make, FOREST_GRID, scaled, model_path, least=10, blocks=16)


# Multilayer perceptron trained by RProp ------------------------------------------
#
# The per-task code is built by factories whose nested functions use only NumPy
# and pandas, so Python workers need nothing but those to run it.

def mlp_size(n_in: int, n_hidden: int) -> int:
    """Weights of a one-hidden-layer network as one flat vector."""
    return n_hidden * n_in + n_hidden + n_hidden + 1


def _network(n_in: int, n_hidden: int):
    """(forward, gradient) of a tanh hidden layer and a linear output."""

    def unpack(w):
        h, i = n_hidden, n_in
        return w[: h * i].reshape(h, i), w[h * i: h * i + h], w[h * i + h: h * i + 2 * h], w[-1]

    def forward(w, x):
        w1, b1, w2, b2 = unpack(w)
        return np.tanh(x @ w1.T + b1) @ w2 + b2

    def gradient(w, x, y, n=1.0):
        """Gradient of 0.5 * sum(n * (f(x) - y)^2), and that error; n: how often each row counts."""
        w1, b1, w2, b2 = unpack(w)
        a = np.tanh(x @ w1.T + b1)
        err = a @ w2 + b2 - y
        sse = float(0.5 * (n * err * err).sum())
        err = n * err
        da = np.outer(err, w2) * (1.0 - a * a)
        return np.concatenate([(da.T @ x).ravel(), da.sum(axis=0), a.T @ err, [err.sum()]]), sse

    return forward, gradient


def _gradient_task(cols: list[str], n_in: int, n_hidden: int, w, y_scale: float):
    _, gradient = _network(n_in, n_hidden)
    size = mlp_size(n_in, n_hidden)

    def per_task(batches):
        total = np.zeros(size + 1)
        for pdf in batches:
            if len(pdf):
                g, sse = gradient(w, pdf[cols].to_numpy(dtype=float),
                                  pdf["product_count"].to_numpy(dtype=float) / y_scale,
                                  pdf["weight"].to_numpy(dtype=float))
                total[:size] += g
                total[size] += sse
        yield pd.DataFrame({"place": np.arange(size + 1), "total": total})

    return per_task


def _gradient_sums(train: DataFrame, n_hidden: int, w: np.ndarray, y_scale: float) -> np.ndarray:
    """Full-batch gradient: one NumPy sum per task, added up by Spark.

    The driver receives len(weights) + 1 numbers, however many rows and tasks there are.
    """
    task = _gradient_task(SCALED, len(SCALED), n_hidden, w, y_scale)
    parts = train.select(*SCALED, "product_count", "weight").mapInPandas(task, "place int, total double")
    sums = parts.groupBy("place").agg(F.sum("total").alias("total")).collect()
    return np.array([r["total"] for r in sorted(sums)], dtype=float)


def rprop_step(w, g, prev, step, up: float = 1.2, down: float = 0.5, max_step: float = 1.0,
               min_step: float = 1e-6):
    """One iRprop- update from the full-batch gradient g: steps grow while its sign
    holds and shrink when it flips (and that weight then waits one epoch)."""
    same = g * prev
    step = np.where(same > 0, np.minimum(step * up, max_step), step)
    step = np.where(same < 0, np.maximum(step * down, min_step), step)
    g = np.where(same < 0, 0.0, g)
    return w - np.sign(g) * step, g, step


def train_mlp_rprop(train: DataFrame, n_hidden: int = 6, epochs: int = 60, seed: int = 11,
                    y_scale: float = 1.0) -> tuple[np.ndarray, list[float]]:
    """Weights after ``epochs`` full-batch RProp epochs, and the error of each epoch."""
    size = mlp_size(len(SCALED), n_hidden)
    rng = np.random.default_rng(seed)
    w = rng.uniform(-0.5, 0.5, size)
    step = np.full(size, 0.05)
    prev = np.zeros(size)
    losses = []
    for _ in range(epochs):
        out = _gradient_sums(train, n_hidden, w, y_scale)
        losses.append(float(out[-1]))
        w, prev, step = rprop_step(w, out[:-1], prev, step)
    return w, losses


def _predict_task(cols: list[str], n_in: int, n_hidden: int, w, y_scale: float):
    forward, _ = _network(n_in, n_hidden)

    def per_batch(batches):
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=float)
            pred = np.maximum(np.round(forward(w, x) * y_scale), 0.0) if len(pdf) else np.zeros(0)
            yield pd.DataFrame({"machine_id": pdf["machine_id"], "bucket_start": pdf["bucket_start"],
                                "actual": pdf["product_count"], "predicted": pred})

    return per_batch


def mlp_predict(df: DataFrame, n_hidden: int, w: np.ndarray, y_scale: float) -> DataFrame:
    task = _predict_task(SCALED, len(SCALED), n_hidden, w, y_scale)
    return df.select("machine_id", "bucket_start", "product_count", *SCALED).mapInPandas(
        task, "machine_id int, bucket_start timestamp_ntz, actual bigint, predicted double")


def forecast_mlp(spark: SparkSession, scaled: DataFrame, weights_path: str, epochs: int = 60,
                 seed: int = 11, n_hidden: int = 6) -> DataFrame:
    """Fit on train rows (every epoch over the full batch), store the weights, predict test rows."""
    # Every epoch reads the distinct training rows, so they are kept in executor memory
    # (spilling to disk); a lost executor recomputes them from the stored features.
    train = distinct_hours(scaled.filter(F.col("split") == "train"), [*SCALED, "product_count"]).persist()
    y_scale = float(train.agg(F.max("product_count")).first()[0] or 1.0) or 1.0
    w, losses = train_mlp_rprop(train, n_hidden=n_hidden, epochs=epochs, seed=seed, y_scale=y_scale)
    train.unpersist()
    spark.createDataFrame(
        [(json.dumps({"n_in": len(SCALED), "n_hidden": n_hidden, "y_scale": y_scale,
                      "weights": w.tolist(), "sse_by_epoch": losses}),)],
        "model string").write.mode("overwrite").text(weights_path)
    return mlp_predict(scaled.filter(F.col("split") == "test"), n_hidden, w, y_scale)


# Comparison ------------------------------------------------------------------------

def last_value(lagged_split: DataFrame) -> DataFrame:
    """Baseline: the next hour repeats the last one."""
    return lagged_split.filter(F.col("split") == "test").select(
        "machine_id", "bucket_start", F.col("product_count").alias("actual"),
        F.col("product_count_lag1").cast("double").alias("predicted"))


def compare_models(predictions: dict[str, DataFrame]) -> DataFrame:
    """RMSE, MAE and R² per model on the test rows; best = lowest RMSE, ties by name.

    R² is null when all test rows hold the same value.
    """
    rows = None
    for name, df in predictions.items():
        d = df.select(F.lit(name).alias("model"), F.col("actual").cast("double").alias("y"),
                      F.col("predicted").cast("double").alias("p"))
        rows = d if rows is None else rows.unionByName(d)
    # One pass, as every reading of the rows runs the models again.
    squares = F.when(F.min("y") < F.max("y"), F.var_pop("y") * F.count("y"))
    m = rows.groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg((F.col("p") - F.col("y")) ** 2)).alias("rmse"),
        F.avg(F.abs(F.col("p") - F.col("y"))).alias("mae"),
        (1 - F.try_divide(F.sum((F.col("p") - F.col("y")) ** 2), squares)).alias("r2"),
    )
    best = F.row_number().over(Window.orderBy("rmse", "model")) == 1
    return m.select("model", "rows", "rmse", "mae", "r2", best.alias("best"))


def errors_by_machine(predictions: dict[str, DataFrame]) -> DataFrame:
    """RMSE and MAE of each model on each machine's test rows."""
    out = None
    for name, df in predictions.items():
        error = F.col("predicted") - F.col("actual")
        m = df.groupBy("machine_id").agg(
            F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(F.abs(error)).alias("mae")).select(
            "machine_id", F.lit(name).alias("model"), "rows", "rmse", "mae")
        out = m if out is None else out.unionByName(m)
    return out


# One model per target ------------------------------------------------------------

TARGETS = {"products": "product_count", "cleanings": "cleaning_count", "rinses": "rinse_count"}
LAG_BASES = ("product_count", "cleaning_count", "rinse_count")


def target_predictors(target_col: str) -> list[str]:
    own = [f"{target_col}_lag{k}" for k in (1, 2, 3)]
    others = [f"{c}_lag1" for c in LAG_BASES if c != target_col]
    return own + others + ["hour_of_day", "weekday"]


def train_target_models(lagged: DataFrame, model_dir: str, seed: int = 7) -> dict[str, str]:
    """Fit and store one model per target on all rows with complete lags.

    The stored pipeline ends by rounding to a whole non-negative count: the
    rounded conditional mean is close to the conditional median, which is what
    mean absolute error rewards for counts.
    """
    paths = {}
    columns = [*TARGETS.values(), *target_predictors("product_count"), *target_predictors("cleaning_count"),
               *target_predictors("rinse_count")]
    hours = distinct_hours(lagged, list(dict.fromkeys(columns))).persist()
    for name, col in TARGETS.items():
        tree = _least_hours(DecisionTreeRegressor(featuresCol="features", labelCol=col, maxDepth=6,
                                                  weightCol="weight", seed=seed), hours, 20)
        rounding = SQLTransformer(
            statement="SELECT *, greatest(round(prediction), 0D) AS forecast FROM __THIS__")
        model = Pipeline(stages=[_assembler(target_predictors(col)), tree, rounding]).fit(hours)
        path = f"{model_dir}/{name}"
        model.write().overwrite().save(path)
        paths[name] = path
    hours.unpersist()
    return paths


def training_mae(lagged: DataFrame, paths: dict[str, str]) -> DataFrame:
    """Per target: mean absolute error of the stored model and of the lag-1 value."""
    out = None
    for name, path in paths.items():
        col = TARGETS[name]
        scored = PipelineModel.load(path).transform(lagged)
        m = scored.agg(F.avg(F.abs(F.col("forecast") - F.col(col))).alias("model_mae"),
                       F.avg(F.abs(F.col(f"{col}_lag1") - F.col(col))).alias("lag1_mae")
                       ).select(F.lit(name).alias("target"), "model_mae", "lag1_mae")
        out = m if out is None else out.unionByName(m)
    return out


def next_hour_features(hourly: DataFrame) -> DataFrame:
    """Predictors of the hour after each machine's last bucket, from its last three hours.

    Hours that the series leaves out count as quiet.
    """
    last = hourly.groupBy("machine_id").agg(F.max("bucket_start").alias("_last"))
    recent = hourly.join(last, "machine_id").filter(
        F.col("bucket_start") >= F.timestamp_add("HOUR", F.lit(-2), F.col("_last")))
    back = (F.timestamp_diff("HOUR", F.col("bucket_start"), F.col("_last")) + 1).alias("k")
    recent = recent.select("machine_id", "_last", back, *LAG_BASES)
    aggs = [F.coalesce(F.max(F.when(F.col("k") == k, F.col(c))), F.lit(0)).alias(f"{c}_lag{k}")
            for c in LAG_BASES for k in (1, 2, 3)]
    nxt = recent.groupBy("machine_id", "_last").agg(*aggs)
    b = F.timestamp_add("HOUR", F.lit(1), F.col("_last"))
    return nxt.select("machine_id", b.cast("timestamp_ntz").alias("bucket_start"),
                      F.hour(b).alias("hour_of_day"), (F.weekday(F.to_date(b)) + 1).alias("weekday"),
                      *[f"{c}_lag{k}" for c in LAG_BASES for k in (1, 2, 3)])


def score_targets(features: DataFrame, paths: dict[str, str]) -> DataFrame:
    """Reload each stored model and forecast every machine's next hour."""
    out = None
    for name, path in paths.items():
        model = PipelineModel.load(path)
        p = model.transform(features).select(
            "machine_id", F.lit(name).alias("target"), "bucket_start",
            F.greatest(F.col("forecast"), F.lit(0.0)).cast("double").alias("prediction"))
        out = p if out is None else out.unionByName(p)
    return out


def publish(forecasts: DataFrame) -> DataFrame:
    """One row per machine and hour with the three forecasts, and the same as JSON."""
    wide = forecasts.groupBy("machine_id", "bucket_start").pivot(
        "target", list(TARGETS)).agg(F.first("prediction"))
    payload = F.struct(
        F.col("machine_id"),
        F.date_format("bucket_start", "yyyy-MM-dd HH:mm:ss").alias("bucket_start"),
        F.col("products"), F.col("cleanings"), F.col("rinses"))
    return wide.select(
        "machine_id", "bucket_start",
        F.col("products").alias("predicted_products"),
        F.col("cleanings").alias("predicted_cleanings"),
        F.col("rinses").alias("predicted_rinses"),
        F.to_json(payload, {"ignoreNullFields": "false"}).alias("json"))


# The next five minutes -----------------------------------------------------------

SHORT_TARGETS = {"products": "product_count", "water": "water_qnty_sum"}
SHORT_LAGS = (1, 2, 3)


def five_minute_lags(buckets: DataFrame) -> DataFrame:
    """Values and three lags of every bucket that any drink reaches, up to the one after the last.

    Each bucket with drinks adds its values to itself and to the three that
    follow, so the long quiet stretches of a machine's series are never built.
    """
    cols = list(SHORT_TARGETS.values())
    reach = buckets.select("machine_id", "bucket_start", *cols,
                           F.explode(F.array(*[F.lit(k) for k in (0, *SHORT_LAGS)])).alias("_k"))
    at = F.timestamp_add("MINUTE", F.col("_k") * 5, F.col("bucket_start")).cast("timestamp_ntz")
    names = [(c, k, f"{c}_lag{k}" if k else c) for c in cols for k in (0, *SHORT_LAGS)]
    lags = reach.groupBy("machine_id", at.alias("bucket_start")).agg(
        *[F.coalesce(F.sum(F.when(F.col("_k") == k, F.col(c))), F.lit(0)).cast("double").alias(n)
          for c, k, n in names])
    last = buckets.groupBy("machine_id").agg(F.max("bucket_start").alias("_last"))
    after = F.timestamp_diff("MINUTE", F.col("_last"), F.col("bucket_start"))
    return lags.join(last, "machine_id").where(after <= 5).select(
        "machine_id", "bucket_start", *[n for _, _, n in names], (after == 5).alias("is_next"))


def five_minute_training(buckets: DataFrame, lags: DataFrame) -> DataFrame:
    """The past rows of ``lags``, and one row that stands for all quiet buckets by its weight."""
    past = lags.where(~F.col("is_next")).drop("is_next", "machine_id", "bucket_start")
    span = buckets.groupBy("machine_id").agg(F.min("bucket_start").alias("_a"), F.max("bucket_start").alias("_b"))
    quiet = span.agg(F.sum(F.timestamp_diff("MINUTE", F.col("_a"), F.col("_b")) / 5 + 1).alias("n")).unionByName(
        past.agg((-F.count(F.lit(1))).cast("double").alias("n"))).agg(F.sum("n").alias("weight"))
    zeros = quiet.select(*[F.lit(0.0).alias(c) for c in past.columns], "weight")
    return past.withColumn("weight", F.lit(1.0)).unionByName(zeros.where("weight > 0"))


def train_five_minute_models(training: DataFrame, model_dir: str) -> dict[str, str]:
    """Fit and store one least-squares model per target; returns their paths."""
    paths = {}
    for name, col in SHORT_TARGETS.items():
        model = Pipeline(stages=[
            _assembler([f"{col}_lag{k}" for k in SHORT_LAGS]),
            LinearRegression(featuresCol="features", labelCol=col, weightCol="weight", solver="normal")]).fit(training)
        paths[name] = f"{model_dir}/{name}"
        model.write().overwrite().save(paths[name])
    return paths


def score_five_minutes(lags: DataFrame, paths: dict[str, str]) -> DataFrame:
    """Reload the stored models and forecast each row, never below 0."""
    for name, path in paths.items():
        lags = PipelineModel.load(path).transform(lags).withColumn(
            f"predicted_{name}", F.greatest(F.col("prediction"), F.lit(0.0))).drop("features", "prediction")
    return lags


def publish_five_minutes(scored: DataFrame) -> DataFrame:
    """Each machine's forecast of its next bucket, and the same as JSON."""
    payload = F.struct("machine_id", F.date_format("bucket_start", "yyyy-MM-dd HH:mm:ss").alias("bucket_start"),
                       *[F.col(f"predicted_{t}").alias(t) for t in SHORT_TARGETS])
    return scored.where("is_next").select(
        "machine_id", "bucket_start", *[f"predicted_{t}" for t in SHORT_TARGETS], F.to_json(payload).alias("json"))
