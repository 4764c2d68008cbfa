"""Predict the number of days it takes to close a case."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.functions.cases import crime_labels, days_to_close
from casework.learning.holdout import TRAIN, subset
from casework.operators.joins import join_aggregate
from casework.sources.database import Source, open_database
from casework.sources.scratch import checkpoint

# Prior weight, in cases, used to shrink per-crime and per-team means towards the global mean.
_PRIOR_CASES = 3.0

_RIDGE_PENALTY = 1e-3


def predict_closure_days(spark: SparkSession, source: Source) -> DataFrame:
    """Train a duration model on Closed cases and predict the duration of every opened case.

    The target is log-transformed days. Crime types are target-encoded, a linear regression combines
    the encodings for each case, and each team's smoothed mean residual is then added. One in five
    Closed cases is held out for evaluation, with ``subset`` set to 'test'.
    """
    cases_df = (
        open_database(spark, source)
        .table("case_record")
        .withColumn("actual_days", days_to_close())
        .filter(F.isnotnull("open_date") & (F.coalesce("actual_days", F.lit(0)) >= 0))
        .withColumn("subset", subset("case_id", "actual_days"))
        .withColumn("target", F.when(F.col("subset") == TRAIN, F.log1p("actual_days")))
    )
    target_stats_df = cases_df.agg(F.avg("target"), F.min("target"), F.max("target"))
    mean_target, min_target, max_target = target_stats_df.first()
    if min_target == max_target:
        predictions_df = cases_df.withColumn("estimate", F.lit(mean_target or 0.0))
    else:
        base_predictions_df = _fit_and_predict(
            checkpoint(_with_crime_features(cases_df, mean_target))
        )
        team_effects_df = base_predictions_df.groupBy("investigation_tid").agg(
            _smoothed_mean(F.col("target") - F.col("by_crimes")).alias("team_effect")
        )
        capped_estimate = F.least(
            F.col("by_crimes") + F.col("team_effect"), F.lit(max_target)
        )
        predictions_df = join_aggregate(
            base_predictions_df, team_effects_df, "investigation_tid"
        )
        predictions_df = predictions_df.withColumn(
            "estimate", F.greatest(capped_estimate, F.lit(min_target))
        )
    predicted_days = F.round(F.expm1("estimate"), 2).alias("predicted_days")
    return predictions_df.select("case_id", "subset", "actual_days", predicted_days)


def _smoothed_mean(residual: Column) -> Column:
    """Return the mean of the non-null residuals, shrunk towards 0 more for smaller samples."""
    return F.coalesce(F.sum(residual), F.lit(0.0)) / (F.count(residual) + _PRIOR_CASES)


def _with_crime_features(cases_df: DataFrame, mean_target: float) -> DataFrame:
    """Add a ``features`` array that aggregates each case's target-encoded crime types."""
    case_cols = ["case_id", "investigation_tid", "subset", "actual_days", "target"]
    exploded_df = cases_df.select(
        *case_cols, F.explode_outer(crime_labels()).alias("crime_type")
    )
    crime_effects_df = exploded_df.groupBy("crime_type").agg(
        _smoothed_mean(F.col("target") - mean_target).alias("effect")
    )
    features = (
        F.max("effect"),
        F.avg("effect"),
        F.log(F.sum(F.exp("effect"))),
        F.log(F.count("effect")),
        F.signum(F.count("effect")),
    )
    return (
        join_aggregate(exploded_df, crime_effects_df, "crime_type", "left")
        .groupBy(*case_cols)
        .agg(
            F.array(*(F.coalesce(feature, F.lit(0.0)) for feature in features)).alias(
                "features"
            )
        )
    )


def _fit_and_predict(cases_df: DataFrame) -> DataFrame:
    """Fit a ridge regression on the training cases and add its predictions as ``by_crimes``."""
    cases_df = cases_df.withColumn("features", array_to_vector("features"))
    regression = LinearRegression(
        labelCol="target",
        predictionCol="by_crimes",
        solver="normal",
        regParam=_RIDGE_PENALTY,
    )
    return regression.fit(cases_df.filter(F.isnotnull("target"))).transform(cases_df)
