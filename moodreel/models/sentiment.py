"""Save, load and apply sentiment models. Batch and streaming jobs share the same scoring logic."""

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, reduce
from typing import Protocol, Self

import numpy as np
import pyarrow.parquet as pq
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from moodreel.functions.text import (
    POST_NOISE_PATTERNS,
    POST_SEPARATORS,
    WHITESPACE,
    clean_post_text,
    post_tokens,
)
from moodreel.functions.values import array_sum, take_last
from moodreel.operators.lookups import TokenLookup
from moodreel.operators.vocabulary import SEQUENCE_LENGTH
from moodreel.sources import files

# A function that maps texts to their positive-class probabilities.
TextScorer = Callable[[list[str]], Sequence[float]]


class Scorer(Protocol):
    """Interface for scoring text in batch and streaming jobs."""

    def predict(self, df: DataFrame, row_key: Sequence[str]) -> DataFrame:
        """Add the `probability` that `text` is positive, a `score` (that rounded to four decimals) and a `label`."""


@dataclass(frozen=True)
class PreprocessingConfig:
    """Tokenization settings and the maximum number of trailing in-vocabulary tokens to score."""

    noise: Sequence[str] = POST_NOISE_PATTERNS
    separators: str = POST_SEPARATORS
    max_tokens: int = SEQUENCE_LENGTH

    def tokens(self, text: Column) -> Column:
        """Clean and tokenize a raw text column."""
        return post_tokens(clean_post_text(text, self.noise), self.separators)

    def split(self, text: str) -> list[str]:
        """Clean and tokenize a Python string the same way as `tokens`."""
        cleaned = reduce(
            lambda acc, pattern: re.sub(pattern.removeprefix("(?U)"), "", acc),
            self.noise,
            text,
        )
        return re.findall(
            f"[^{re.escape(self.separators)}]+", cleaned.lower().strip(WHITESPACE)
        )


@dataclass(frozen=True)
class SentimentModel:
    """A logistic model of `(token, weight)` rows. Log-odds are `bias` plus the last in-vocabulary tokens' weights."""

    weights: DataFrame
    bias: float = 0.0
    preprocessing: PreprocessingConfig = PreprocessingConfig()

    @classmethod
    def from_lexicon(cls, lexicon: DataFrame) -> Self:
        """Build a model that uses a lexicon's polarities as token weights."""
        polarity_df = lexicon.filter(F.col("polarity").isNotNull())
        return cls(
            polarity_df.select(
                F.col("word_form").alias("token"), F.col("polarity").alias("weight")
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load a saved model."""
        settings = files.read_json(spark, f"{model_dir}/settings.json")
        weights_df = spark.read.schema("token string, weight double").parquet(
            f"{model_dir}/weights"
        )
        return cls(
            weights_df,
            settings["bias"],
            PreprocessingConfig(**settings["preprocessing"]),
        )

    def save(self, model_dir: str) -> None:
        """Atomically write the preprocessing settings and weights to a new directory."""
        spark = self.weights.sparkSession
        staging_dir = files.make_staging_path(model_dir)
        self.weights.write.parquet(f"{staging_dir}/weights")
        settings = {"bias": self.bias, "preprocessing": asdict(self.preprocessing)}
        files.write_json(spark, f"{staging_dir}/settings.json", settings)
        files.commit_staged_path(spark, staging_dir, model_dir)

    def predict(self, df: DataFrame, row_key: Sequence[str]) -> DataFrame:
        """Add `probability`, `score` and `label` for the `text` column. Null text is treated as empty."""
        weighted_df = self._token_weights.translate(
            df, row_key, self.preprocessing.tokens(F.col("text")), "_weights"
        )
        log_odds = (
            array_sum(
                take_last(F.array_compact("_weights"), self.preprocessing.max_tokens)
            )
            + self.bias
        )
        return (
            weighted_df.withColumn("_log_odds", log_odds)
            .withColumns(
                build_prediction_columns(
                    1 / (1 + F.exp(-F.col("_log_odds"))), F.col("_log_odds") > 0
                )
            )
            .drop("_weights", "_log_odds")
        )

    @cached_property
    def _token_weights(self) -> TokenLookup:
        return TokenLookup(self.weights)


@dataclass(frozen=True)
class BatchModel:
    """A user-supplied model. `load()` runs once per Python worker and returns a batch scoring function."""

    load: Callable[[], TextScorer]
    batch_size: int = 50

    @classmethod
    def from_saved(cls, spark: SparkSession, model_dir: str) -> Self:
        """Wrap a saved `SentimentModel` as a Python scorer. Each worker reads the weights directly from `model_dir`."""
        model = SentimentModel.load(spark, model_dir)
        location = files.resolve_location(spark, f"{model_dir}/weights")
        bias = model.bias
        preprocessing = model.preprocessing

        def load() -> TextScorer:
            filesystem, path = location.open()
            table = pq.read_table(path, filesystem=filesystem)
            weights = dict(zip(table["token"].to_pylist(), table["weight"].to_pylist()))

            def predict_probability(text: str) -> float:
                token_weights = [
                    weights[token]
                    for token in preprocessing.split(text)
                    if token in weights
                ]
                return (
                    1
                    + math.tanh(
                        (sum(token_weights[-preprocessing.max_tokens :]) + bias) / 2
                    )
                ) / 2

            return lambda texts: [predict_probability(text) for text in texts]

        return cls(load)

    def predict(self, df: DataFrame, row_key: Sequence[str]) -> DataFrame:
        """Add `probability`, `score` and `label` for the `text` column. Null text is treated as empty."""
        load = self.load

        def make_predict_fn() -> Callable[[np.ndarray], np.ndarray]:
            score_texts = load()
            return lambda texts: np.asarray(
                score_texts(texts.tolist()), dtype=np.float64
            )

        score_udf = predict_batch_udf(
            make_predict_fn, return_type=DoubleType(), batch_size=self.batch_size
        )
        scored_df = df.withColumn(
            "probability", score_udf(F.coalesce("text", F.lit("")))
        )
        return scored_df.withColumns(
            build_prediction_columns(F.col("probability"), F.col("probability") > 0.5)
        )


def build_prediction_columns(
    probability: Column, is_positive: Column
) -> dict[str, Column]:
    """Build the output columns shared by all scorers. Rounding the score to four decimals does not affect the label."""
    return {
        "probability": probability,
        "label": F.when(is_positive, "positive").otherwise("negative"),
        "score": F.bround(probability, 4),
    }
