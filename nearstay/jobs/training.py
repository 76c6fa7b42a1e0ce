"""Train a price model on feature files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearstay.cleaning.feature_rows import MAX_PRICE, read_feature_rows
from nearstay.models.evaluation import mean_squared_error
from nearstay.models.price_model import PriceModel
from nearstay.operators.sampling import with_split
from nearstay.sources.workspace import materialize


def read_examples(
    spark: SparkSession,
    features: str,
    file_format: str | None = None,
    max_price: float | None = MAX_PRICE,
) -> DataFrame:
    """Read the valid feature rows and label them with an 80/20 train/test split."""
    return with_split(read_feature_rows(spark, features, file_format, max_price))


def train(
    spark: SparkSession,
    features: str,
    model_path: str,
    kind: str = "tree",
    file_format: str | None = None,
    **params
) -> DataFrame:
    """Fit a model on the training split, save it and return the examples from both splits."""
    examples = materialize(read_examples(spark, features, file_format))
    PriceModel.fit(examples.filter("split = 'train'"), kind, **params).save(model_path)
    return examples


def train_and_evaluate(
    spark: SparkSession, features: str, model_path: str, kind: str = "tree", **params
) -> DataFrame:
    """Train a model and return each row's prediction with the mean squared error of its split.

    The saved model is reloaded for scoring, so the predictions match those of the pricing jobs.
    """
    examples = train(spark, features, model_path, kind, **params)
    predictions = PriceModel.load(model_path).predict(examples)
    # Safe to broadcast: the metrics table has only two rows, one per split.
    return predictions.join(
        F.broadcast(mean_squared_error(predictions)), "split"
    ).select("line_id", "split", "price", "prediction", "split_mse")
