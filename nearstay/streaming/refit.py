"""Incrementally refit a linear price model on all feature lines seen so far."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearstay import schemas
from nearstay.cleaning.feature_rows import clean_feature_rows
from nearstay.models.least_squares import Moments, compute_scaled_sums
from nearstay.schemas import FEATURES
from nearstay.session import create_local_df
from nearstay.streaming.job import BatchLog, StreamingJob


class LinearRefit(StreamingJob):
    """Saves the exact least-squares model after every batch, keeping only cross-product sums as state.

    `models.read()` returns a table of saved models, from which pricing can load the latest valid one.
    The weights are null while the data has no unique solution.
    """

    input_schema = schemas.LINES
    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.models = BatchLog(
            spark,
            f"{folder}/models",
            schemas.schema(*schemas.SAVED_MODELS, row_count=schemas.LONG),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return compute_scaled_sums(clean_feature_rows(stream_df))

    def apply(self, batch_df: DataFrame, batch_number: int) -> None:
        moments = Moments.merged(batch_df.collect())
        weights, is_unique = moments.fit()
        model = (
            batch_number,
            len(FEATURES),
            weights.tolist() if is_unique else None,
            0.0,
            moments.count,
        )
        self.models.append(
            create_local_df(self.spark, [model], self.models.schema), batch_number
        )

    def result(self) -> DataFrame:
        latest_model = self.models.read().orderBy(F.desc("model_id")).first()
        row_count, weights = (
            (latest_model.row_count, latest_model.weights)
            if latest_model
            else (0, None)
        )
        weight_rows = [
            (index, name, weights and weights[index], row_count)
            for index, name in enumerate(FEATURES)
        ]
        return create_local_df(
            self.spark,
            weight_rows,
            "slot int, feature string, weight double, row_count long",
        )
