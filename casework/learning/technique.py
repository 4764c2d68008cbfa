"""Predict the technique for lab analyses where it is missing or invalid."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.functions.text import is_in_ignore_case
from casework.learning.holdout import TRAIN, subset
from casework.model.vocabulary import TECHNIQUES
from casework.sources.database import Source, open_database

# Number of hash buckets for terms, which bounds the model size.
_NUM_FEATURES = 2**14

# Additive smoothing applies to every feature, including unused ones. The default of 1 would
# outweigh the term counts of a rare technique.
_SMOOTHING = 0.01


def infer_missing_technique(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each analysis's technique from its findings text and evidence type.

    The model is multinomial naive Bayes. One in five analyses with a valid technique is held out
    for evaluation, with ``subset`` set to 'test'.
    """
    db = open_database(spark, source)
    valid_technique = F.when(
        is_in_ignore_case("technique_used", *TECHNIQUES), F.lower("technique_used")
    )
    analyses_df = (
        db.relation("lab_analysis")
        .withColumn("known_technique", valid_technique)
        .withColumn("subset", subset("analysis_id", "known_technique"))
    )
    is_training = F.col("subset") == TRAIN
    (train_labels,) = (
        analyses_df.filter(is_training).agg(F.collect_set("known_technique")).first()
    )
    labels = F.lit(sorted(train_labels) or [TECHNIQUES[0].lower()])

    if len(train_labels) < 2:
        predictions_df = analyses_df.withColumn("prediction", F.lit(0))
    else:
        evidence_types_df = db.relation("evidence_items").select(
            "evidence_id", "evidence_type"
        )
        features_df = _with_features(
            analyses_df.join(evidence_types_df, "evidence_id", "left")
        )
        label_index = F.array_position(labels, F.col("known_technique")) - 1
        classifier = NaiveBayes(
            smoothing=_SMOOTHING, probabilityCol="", rawPredictionCol=""
        )
        model = classifier.fit(
            features_df.filter(is_training).withColumn("label", label_index)
        )
        predictions_df = model.transform(features_df)
    predicted_technique = labels[F.col("prediction").cast("int")].alias(
        "predicted_technique"
    )
    return predictions_df.select(
        "analysis_id", "subset", "known_technique", predicted_technique
    )


def _with_features(analyses_df: DataFrame) -> DataFrame:
    findings = F.lower(F.coalesce("findings", F.lit("")))
    tokens = F.regexp_extract_all(findings, F.lit(r"\p{L}+"), 0)
    item_type_token = F.concat_ws(":", F.lit("item type"), F.lower("evidence_type"))
    terms_df = analyses_df.withColumn("terms", F.array_append(tokens, item_type_token))
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(terms_df)
