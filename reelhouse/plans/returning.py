"""Which clients will rate again in the next three months.

A logistic regression on how much and how lately a client rated. It learns from the four quarters
before the cutoff, each predicted from what was known when it began, so nothing from the cutoff on
reaches the model. One aggregation over the ratings gives every client's history for all quarters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.columns import platform_of
from reelhouse.session import materialize

AMAZON_CUTOFF = dt.date(2015, 10, 1)
NETFLIX_CUTOFF = dt.date(2006, 10, 1)
HORIZON_MONTHS = 3
TRAINING_QUARTERS = 4
FEATURES = ["all_time", "last_year", "last_quarter", "idle"]


def client_histories(ratings: DataFrame, cutoff: dt.date) -> DataFrame:
    """Per client and quarter start with earlier ratings: their number, the features, and whether the client returned.

    ``quarters_back`` is 0 for the quarter that starts at ``cutoff``.
    """
    day = F.col("rating_date")
    quarters = []
    for back in range(TRAINING_QUARTERS + 1):
        start = F.add_months(F.lit(cutoff), -HORIZON_MONTHS * back)
        since = lambda months: F.log1p(F.count_if((day < start) & (day >= F.add_months(start, -months))))
        quarters.append(
            F.struct(
                F.lit(back).alias("quarters_back"),
                F.count_if(day < start).alias("earlier_ratings"),
                F.log1p(F.count_if(day < start)).alias("all_time"),
                since(12).alias("last_year"),
                since(3).alias("last_quarter"),
                F.log1p(F.date_diff(start, F.max(F.when(day < start, day)))).alias("idle"),
                (F.count_if((day >= start) & (day < F.add_months(start, HORIZON_MONTHS))) > 0).alias("returned"),
            )
        )
    histories = ratings.groupBy("client_id").agg(F.array(*quarters).alias("quarters"))
    return histories.select("client_id", F.inline("quarters")).where("earlier_ratings > 0")


def client_return_prediction(ratings: DataFrame, cutoff: dt.date, model_path: str) -> DataFrame:
    """Every client with ratings before ``cutoff``, whether they returned, and the estimate that they would.

    The fitted model is saved under ``model_path``. Without any earlier quarter to learn from, no
    model is saved and the estimate is one half.
    """
    histories = materialize(client_histories(ratings, cutoff), "client-histories")
    past = histories.where("quarters_back > 0").withColumn("label", F.col("returned").cast("double"))
    now = histories.where("quarters_back = 0")
    if past.isEmpty():
        scored = now.withColumn("return_probability", F.lit(0.5))
    else:
        steps = [VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(regParam=1e-3)]
        Pipeline(stages=steps).fit(past).write().overwrite().save(model_path)
        scored = PipelineModel.load(model_path).transform(now).withColumn("return_probability", vector_to_array("probability")[1])
    return scored.select("client_id", platform_of("client_id").alias("platform"), "earlier_ratings", "returned", "return_probability")
