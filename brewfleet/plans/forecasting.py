"""The forecasting flow: logs -> hourly features -> split -> scaling -> models.

Hours with events are written to the run folder, so that the feeds are cleansed once.  The
dense series and its lags are cheaper to build from them again than to store.  The features
that models train on are stored too: every training epoch and every model reads those.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from brewfleet.operators import features as feat
from brewfleet.operators import forecast as fc
from brewfleet.plans.star import Star
from brewfleet.sources.tables import new_run_dir


class FeatureRun:
    def __init__(self, spark: SparkSession, data_dir: str, job: str = "forecast"):
        self.spark = spark
        self.star = Star(spark, data_dir)
        self.dir = new_run_dir(spark, job)

    def _stored(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def aligned(self) -> DataFrame:
        s = self.star
        return self._stored(feat.align_feeds(s.log_rows("product", ("ext_time",)), s.log_rows("rinse", ()),
                                             s.log_rows("cleaning", ()), s.log_rows("info", ())), "aligned")

    @cached_property
    def dense(self) -> DataFrame:
        # Not stored: its rows lie by machine already, which the lags need.
        return feat.fill_gaps(self.aligned)

    @cached_property
    def lagged(self) -> DataFrame:
        return feat.lag_features(self.dense)

    @cached_property
    def split(self) -> DataFrame:
        return feat.split_series(self.lagged, feat.split_cutoff(self.lagged))

    @cached_property
    def normalized(self) -> DataFrame:
        return feat.apply_min_max(self.split, feat.fit_min_max(self.split))

    @cached_property
    def scaled(self) -> DataFrame:
        """The normalized rows, stored for the models, which read them often."""
        return self._stored(self.normalized, "normalized")

    def model_path(self, name: str) -> str:
        return f"{self.dir}/models/{name}"

    def predictions(self, model: str) -> DataFrame:
        if model == "linear":
            return fc.forecast_linear(self.scaled, self.model_path("linear"))
        if model == "tree":
            return fc.forecast_tree(self.scaled, self.model_path("tree"))
        if model == "forest":
            return fc.forecast_forest(self.scaled, self.model_path("forest"))
        if model == "mlp":
            return fc.forecast_mlp(self.spark, self.scaled, self.model_path("mlp"))
        if model == "last_value":
            return fc.last_value(self.split)
        raise ValueError(model)

    @cached_property
    def target_lagged(self) -> DataFrame:
        return feat.lag_features(self.dense, extra_lag_columns=("cleaning_count", "rinse_count"))

    @cached_property
    def target_models(self) -> dict[str, str]:
        return fc.train_target_models(self.target_lagged, f"{self.dir}/models/targets")

    def target_forecasts(self) -> DataFrame:
        return fc.score_targets(fc.next_hour_features(self.aligned), self.target_models)
