"""Recommend detectives for unassigned cases."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casework.functions.cases import crime_labels, derive_status, has_status
from casework.functions.staff import has_role, is_active
from casework.model.vocabulary import OPEN, PENDING
from casework.operators.grouping import union_all
from casework.operators.joins import join_aggregate, anti_join
from casework.sources.database import CaseDatabase, Source, open_database
from casework.sources.scratch import checkpoint

_FEATURE_KEY = ["basis", "basis_value"]

# Pseudocount added to each feature's assignment total to down-weight rare features.
_PRIOR_ASSIGNMENTS = 2

# Fallback share for detectives with no relevant history. It is below any observed share, so it
# only fills the remaining ranks.
_SMOOTHING_SHARE = 1e-12

# Number of Open cases at which a detective's score is halved.
_HALF_SCORE_CASELOAD = 20


def recommend_case_handlers(
    spark: SparkSession, source: Source, top: int = 3
) -> DataFrame:
    """Recommend the ``top`` active detectives for each unassigned Open or Pending case.

    A case's features are its team and each of its crime types. A detective's score for a feature is
    their share of its past assignments, discounted by their current ``open_cases``. Their score for
    a case is the maximum over its features, and ``basis`` identifies the feature used. If history
    yields too few candidates, the detectives with the lowest caseloads fill the remaining ranks.
    Cases are scored independently, so recommendations do not count towards caseloads.

    Because the score is a maximum, a case's top N detectives are always among the top N of its
    features. The ranking is therefore exact without a cross join of cases and detectives.
    """
    db = open_database(spark, source)
    active_cases_df = db.table("case_record").filter(
        has_status(OPEN) | has_status(PENDING)
    )
    unassigned_df = anti_join(
        active_cases_df, db.relation("handle", repeats=True), "case_id"
    )
    top_by_feature_df = _top_n_per_group(
        _compute_feature_scores(db), _FEATURE_KEY, top
    ).drop("rank")
    features = F.array_append(
        _build_case_features(), _build_feature("availability", F.lit(""))
    )
    case_features_df = unassigned_df.select(
        "case_id", derive_status(), F.inline(features)
    )
    candidates_df = (
        join_aggregate(case_features_df, top_by_feature_df, _FEATURE_KEY)
        .groupBy("case_id", "case_status", "personnel_id", "p_name", "open_cases")
        .agg(F.max(F.struct("score", *_FEATURE_KEY)).alias("best"))
        .select("*", "best.*")
    )
    return _top_n_per_group(candidates_df, ["case_id"], top).select(
        "case_id",
        "case_status",
        "rank",
        "personnel_id",
        "p_name",
        "open_cases",
        "score",
        *_FEATURE_KEY
    )


def _build_feature(basis: str, value: Column) -> Column:
    return F.struct(
        F.lit(basis).alias("basis"), value.cast("string").alias("basis_value")
    )


def _build_case_features() -> Column:
    """Build a case's feature array, with one struct per crime type and one for its team."""
    crime_features = F.transform(
        F.coalesce(crime_labels(), F.array()),
        lambda label: _build_feature("crime", label),
    )
    return F.array_append(
        crime_features, _build_feature("team", F.col("investigation_tid"))
    )


def _compute_feature_scores(db: CaseDatabase) -> DataFrame:
    """Score each active detective on every feature of their assigned cases and on availability."""
    cases_df = db.table("case_record").select(
        "case_id",
        has_status(OPEN).alias("is_open"),
        _build_case_features().alias("traits"),
    )
    assignment_counts_df = checkpoint(
        db.relation("handle")
        .join(cases_df, "case_id")
        .select("personnel_id", "is_open", F.inline("traits"))
        .groupBy("personnel_id", *_FEATURE_KEY)
        .agg(
            F.count("*").alias("assignments"), F.count_if("is_open").alias("open_cases")
        )
    )
    # Every case has exactly one team, so summing only the team rows avoids double counting.
    caseloads_df = (
        assignment_counts_df.filter(F.col("basis") == "team")
        .groupBy("personnel_id")
        .agg(F.sum("open_cases").alias("open_cases"))
    )
    detectives_df = db.table("personnel").filter(has_role("detectives") & is_active())
    feature_totals_df = assignment_counts_df.groupBy(*_FEATURE_KEY).agg(
        F.sum("assignments").alias("total")
    )
    share = F.col("assignments") / (F.col("total") + _PRIOR_ASSIGNMENTS)
    fallback_feature = F.inline(F.array(_build_feature("availability", F.lit(""))))
    shares_df = union_all(
        [
            join_aggregate(
                assignment_counts_df, feature_totals_df, _FEATURE_KEY
            ).select("personnel_id", *_FEATURE_KEY, share.alias("share")),
            detectives_df.select(
                "personnel_id", fallback_feature, F.lit(_SMOOTHING_SHARE).alias("share")
            ),
        ]
    )
    available_df = detectives_df.select("personnel_id", "p_name").join(
        caseloads_df, "personnel_id", "left"
    )
    return join_aggregate(
        shares_df, available_df.fillna({"open_cases": 0}), "personnel_id"
    ).withColumn(
        "score", F.col("share") / (1 + F.col("open_cases") / _HALF_SCORE_CASELOAD)
    )


def _top_n_per_group(
    scored_df: DataFrame, group_cols: list[str], top: int
) -> DataFrame:
    """Rank by score and keep the ``top`` rows per group. Spark applies this limit pre-shuffle."""
    score_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("score"), "personnel_id"
    )
    return scored_df.withColumn("rank", F.row_number().over(score_window)).filter(
        F.col("rank") <= top
    )
