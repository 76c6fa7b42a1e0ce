"""Error metrics for evaluating predictions against actual prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearstay.models.saved import IS_VALID_MODEL, Model
from nearstay.operators.joins import measured, skew_join
from nearstay.operators.ordering import with_running_totals
from nearstay.schemas import FEATURES
from nearstay.sources.workspace import materialize

_ERROR_METRICS = (
    "count(*) AS row_count",
    "avg(residual * residual) AS mse",
    "avg(abs(residual)) AS mae",
    "avg(residual) AS bias",
)


def score_table(df: DataFrame, model: Model) -> DataFrame:
    """Add `model_id`, `prediction` and `residual`, dropping rows with a null prediction."""
    columns = {
        "model_id": F.lit(model.model_id).cast("long"),
        "residual": F.expr("price - prediction"),
    }
    return model.predict(df).filter("prediction IS NOT NULL").withColumns(columns)


def mean_squared_error(scored_df: DataFrame) -> DataFrame:
    """Compute the mean squared error for each `split`."""
    return scored_df.groupBy("split").agg(
        F.expr("avg(pow(price - prediction, 2)) AS split_mse")
    )


def errors_by_segment(scored_df: DataFrame) -> DataFrame:
    """Compute error metrics by home size and price band, with rolled-up dimensions labelled `all`."""
    size_expr = """CASE WHEN bedrooms < 1 THEN 'studio' WHEN bedrooms < 2 THEN 'small'
        WHEN bedrooms < 4 THEN 'medium' ELSE 'large' END"""
    band_expr = "CASE WHEN price < 100 THEN 'budget' WHEN price < 250 THEN 'middle' ELSE 'premium' END"
    segments = scored_df.groupBy(
        F.expr(f"{size_expr} AS home_size"), F.expr(f"{band_expr} AS price_band")
    )
    return (
        segments.agg(*map(F.expr, _ERROR_METRICS))
        .cube("home_size", "price_band")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            *(
                F.expr(f"sum({metric} * row_count) / sum(row_count) AS {metric}")
                for metric in ("mse", "mae", "bias")
            ),
        )
        .fillna("all", ["home_size", "price_band"])
    )


def rank_saved_models(df: DataFrame, models: DataFrame) -> DataFrame:
    """Return every saved model with its error metrics and `mse` rank. Ties go to the newer model.

    The input is scanned once. If the models are too large to broadcast, both sides are joined in chunks.
    """
    weight_exprs = (f"weights[{i}] AS weight_{name}" for i, name in enumerate(FEATURES))
    valid_models = measured(
        models.filter(IS_VALID_MODEL).selectExpr(
            "model_id", "num_features", "intercept", *weight_exprs
        )
    )
    prediction_expr = " + ".join(
        ["intercept", *(f"weight_{name} * {name}" for name in FEATURES)]
    )
    metrics_df = (
        skew_join(
            df.withColumn("num_features", F.lit(len(FEATURES))),
            valid_models,
            ["num_features"],
        )
        .selectExpr("model_id", f"price - ({prediction_expr}) AS residual")
        .groupBy("model_id")
        .agg(*map(F.expr, _ERROR_METRICS))
        .selectExpr("*", "~model_id AS age", "1L AS models")
    )
    ranked_df = with_running_totals(
        materialize(metrics_df), [], ["mse", "age"], ["models"]
    )
    return models.join(ranked_df, "model_id", "left").selectExpr(
        "model_id",
        f"{IS_VALID_MODEL} AS usable",
        "nvl(row_count, 0) AS row_count",
        "mse",
        "mae",
        "bias",
        "int(models_before + 1) AS mse_rank",
    )
