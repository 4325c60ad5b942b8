"""A rating model: predict total rating of unrated games from their catalogue facts.

Features are the game's genres and platforms (multi-hot), its game type
(one-hot) and release year; the target is ``total_rating``. The model is an
MLlib linear regression with light L2 regularisation, trained on the rated
current games and applied to the unrated ones. Training and scoring are
distributed MLlib jobs; nothing is gathered on the driver but the coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StringIndexer, VectorAssembler, Imputer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.operators.reports import distinct_ids


def _as_tokens(column: str):
    return F.transform(distinct_ids(F.col(column)), lambda x: x.cast("string"))


def _features_frame(games: DataFrame) -> DataFrame:
    as_tokens = _as_tokens
    return games.select(
        "id", "name", "total_rating",
        as_tokens("genres").alias("genre_tokens"),
        as_tokens("platforms").alias("platform_tokens"),
        F.coalesce(F.col("game_type").cast("string"), F.lit("none")).alias("type_token"),
        F.col("release_year").cast("double").alias("year"),
    )


def rating_model_pipeline(reg_param: float = 0.1) -> Pipeline:
    """Feature encoding and linear regression as one MLlib pipeline."""
    return Pipeline(stages=[
        CountVectorizer(inputCol="genre_tokens", outputCol="genre_vec", binary=True, minDF=1.0),
        CountVectorizer(inputCol="platform_tokens", outputCol="platform_vec", binary=True, minDF=1.0),
        StringIndexer(inputCol="type_token", outputCol="type_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["type_idx"], outputCols=["type_vec"], handleInvalid="keep"),
        Imputer(inputCols=["year"], outputCols=["year_filled"], strategy="median"),
        VectorAssembler(inputCols=["genre_vec", "platform_vec", "type_vec", "year_filled"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="total_rating", predictionCol="prediction",
                         regParam=reg_param, elasticNetParam=0.0),
    ])


def rating_model_unrated_games(games: DataFrame, reg_param: float = 0.1) -> DataFrame:
    """Predicted total rating for current games without one, learned from the rated ones."""
    frame = _features_frame(games)
    rated = frame.where(F.col("total_rating").isNotNull()).withColumn("total_rating", F.col("total_rating").cast("double"))
    unrated = frame.where(F.col("total_rating").isNull())
    model = rating_model_pipeline(reg_param).fit(rated)
    scored = model.transform(unrated)
    return scored.select("id", "name", F.col("prediction").alias("predicted_total_rating"))
