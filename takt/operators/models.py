"""Learned corrections of order quotes, trained with Spark ML.

Both models share one feature pipeline over order columns: the quote (and its
logarithm), quantity, planned calendar length and production line (hashed).
Training and scoring are distributed Spark ML stages; nothing is collected.

* ``actual_hours``: the prediction is the quote times a ratio learned per
  quote-size segment (decade of the quote).  Within a segment the ratio
  minimising the absolute error in hours, ``sum |actual - r * quote|``, is the
  quote-weighted median of ``actual / quote``; it comes from a histogram of
  the ratio (one partial aggregate) and a running sum over its bins.  Sparse
  segments, such as the rare huge quotes that dominate the error in hours,
  are shrunk toward the quote itself (``r = 1``).
* ``overrun``: logistic regression gives the probability that actual hours
  exceed the quote.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Width of the hashed production line, however many lines there are.
LINE_FEATURES = 1024


def order_features(orders: DataFrame) -> DataFrame:
    """Numeric order features with NULLs replaced and flagged."""
    offer = F.col("ManHoursOffer").cast("double")
    days = F.datediff("EndDate", "StartDate")
    return orders.select(
        F.col("OrderID").cast("bigint").alias("OrderID"),
        offer.alias("offer"),
        F.col("ManHoursAfterProduction").cast("double").alias("actual"),
        F.log1p(F.greatest(F.coalesce(offer, F.lit(0.0)), F.lit(0.0))).alias("f_log_offer"),
        F.coalesce(F.col("Quantity").cast("double"), F.lit(0.0)).alias("f_quantity"),
        F.when(days.isNull(), -2.0).otherwise(F.greatest(days, F.lit(-1)).cast("double")).alias("f_days"),
        F.coalesce(F.col("ProductionLine").cast("string"), F.lit("none")).alias("line"))


def _feature_stages():
    return [
        FeatureHasher(inputCols=["line"], outputCol="line_vec", numFeatures=LINE_FEATURES),
        VectorAssembler(inputCols=["f_log_offer", "f_quantity", "f_days", "line_vec"],
                        outputCol="features"),
    ]


def held_out(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training orders (OrderID not divisible by 5) and scored orders (the rest)."""
    test = (F.col("OrderID") % 5) == 0
    return features.where(~test), features.where(test & (F.col("offer") > 0))


def segment_ratios(train: DataFrame, bin_width: float = 0.0005,
                   prior_weight: float = 500.0) -> DataFrame:
    """``segment, ratio`` per quote decade, shrunk toward 1 for sparse segments."""
    ratio = F.col("actual") / F.col("offer")
    bins = train.groupBy("segment", F.floor(ratio / bin_width).alias("bin")).agg(
        F.sum("offer").alias("w"), F.count(F.lit(1)).alias("n"))
    # One row per segment and histogram bin: bounded by the bin count, not the data.
    running = Window.partitionBy("segment").orderBy("bin").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("segment")
    cum = bins.select("segment", "bin", F.sum("w").over(running).alias("cum"),
                      F.sum("w").over(whole).alias("total"), F.sum("n").over(whole).alias("n"))
    med = cum.where(F.col("cum") >= F.col("total") / 2).groupBy("segment").agg(
        F.min("bin").alias("bin"), F.first("n").alias("n"))
    raw = (F.col("bin") + 0.5) * bin_width
    shrink = F.col("n") / (F.col("n") + F.lit(prior_weight))
    return med.select("segment", (F.lit(1.0) + (raw - 1.0) * shrink).alias("ratio"))


def _segment():
    return F.floor(F.log10(F.greatest(F.col("offer"), F.lit(1.0)))).cast("int")


def actual_hours(orders: DataFrame) -> DataFrame:
    """``OrderID, predicted_hours`` for every held-out order with a positive quote."""
    feats = order_features(orders).withColumn("segment", _segment())
    train, score = held_out(feats)
    train = train.where(F.col("actual").isNotNull() & (F.col("offer") > 0))
    ratios = F.broadcast(segment_ratios(train))  # one row per quote decade
    pred = score.join(ratios, "segment", "left")
    return pred.select("OrderID", (F.col("offer") * F.coalesce("ratio", F.lit(1.0)))
                       .alias("predicted_hours"))


def overrun(orders: DataFrame, max_iter: int = 50) -> DataFrame:
    """``OrderID, p_overrun`` for every held-out order with a positive quote."""
    feats = order_features(orders)
    train, score = held_out(feats)
    train = train.where(F.col("actual").isNotNull() & (F.col("offer") > 0)) \
                 .withColumn("label", (F.col("actual") > F.col("offer")).cast("double"))
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                            regParam=0.01)
    model = Pipeline(stages=[*_feature_stages(), lr]).fit(train)
    pred = model.transform(score)
    return pred.select("OrderID",
                       vector_to_array("probability").getItem(1).alias("p_overrun"))
