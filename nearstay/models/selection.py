"""Model selection, tree depth tuning and feature set comparison. Inputs must have a `split` column."""

from collections.abc import Sequence
from functools import partial
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearstay.functions.numbers import double
from nearstay.models.evaluation import mean_squared_error
from nearstay.models.price_model import KINDS, PriceModel
from nearstay.models.trees import leaf_paths, read_trees
from nearstay.operators.joins import measured, skew_join
from nearstay.operators.sampling import with_fold
from nearstay.schemas import FEATURES
from nearstay.session import run_concurrently, create_local_df
from nearstay.sources.workspace import materialize, create_scratch_folder

DETAIL_CATEGORIES = ("room_type", "property_type", "cancellation_policy")

# Target encoding adds this many pseudo-rows at the global mean price to avoid overfitting rare categories.
PRIOR_ROWS = 20


def compare_models(df: DataFrame, model_path: str) -> DataFrame:
    """Compute train and test MSE for every kind of model, and save the one with the lowest test MSE."""
    spark, df = df.sparkSession, materialize(df)
    schema = "model string, train_rows long, test_rows long, train_mse double, test_mse double, is_best boolean"
    split_counts = dict(df.groupBy("split").count().collect())
    if len(split_counts) < 2:
        return create_local_df(spark, [], schema)

    fit_tasks = (
        partial(PriceModel.fit, df.filter("split = 'train'"), kind) for kind in KINDS
    )
    models = dict(zip(KINDS, run_concurrently(spark, fit_tasks)))
    for kind, model in models.items():
        df = model.predict(df).withColumnRenamed("prediction", kind)
    mse_df = df.groupBy("split").agg(
        *(F.expr(f"avg(pow(price - {kind}, 2)) AS {kind}") for kind in KINDS)
    )
    mse = {row["split"]: row for row in mse_df.collect()}

    best_kind = min(KINDS, key=lambda kind: mse["test"][kind])
    models[best_kind].save(model_path)
    results = [
        (
            kind,
            split_counts["train"],
            split_counts["test"],
            mse["train"][kind],
            mse["test"][kind],
            kind == best_kind,
        )
        for kind in KINDS
    ]
    return create_local_df(spark, results, schema)


def tune_depth(
    df: DataFrame,
    model_path: str,
    depths: Sequence[int] = range(2, 11),
    num_folds: int = 5,
) -> DataFrame:
    """Cross-validate tree depths on the training split, then refit, test and save the best model."""
    spark = df.sparkSession
    df = materialize(with_fold(df, num_folds))
    schema = """max_depth int, fold int, fold_rows long, fold_mse double, cv_mse double,
        chosen boolean, test_mse double"""
    fold_counts = dict(
        df.groupBy(F.expr("if(split = 'train', fold, 0)")).count().collect()
    )
    if len(fold_counts) <= num_folds:
        return create_local_df(spark, [], schema)

    train = df.filter("split = 'train'")
    fold_ids = range(1, num_folds + 1)
    fold_errors = run_concurrently(
        spark, (partial(_errors_by_depth, train, fold, depths) for fold in fold_ids)
    )
    cv_mse = {
        depth: fmean(fold_mse[depth] for fold_mse in fold_errors) for depth in depths
    }
    best_depth = min(depths, key=lambda depth: (cv_mse[depth], depth))

    model = PriceModel.fit(train, "tree", maxDepth=best_depth)
    model.save(model_path)
    test_mse = {
        best_depth: mean_squared_error(model.predict(df.filter("split = 'test'")))
        .first()
        .split_mse
    }
    results = [
        (
            depth,
            fold,
            fold_counts[fold],
            fold_mse[depth],
            cv_mse[depth],
            depth == best_depth,
            test_mse.get(depth),
        )
        for depth in depths
        for fold, fold_mse in zip(fold_ids, fold_errors)
    ]
    return create_local_df(spark, results, schema)


def _errors_by_depth(
    train: DataFrame, fold: int, depths: Sequence[int]
) -> dict[int, float]:
    """Compute one fold's validation MSE at every depth by fitting the deepest tree once and truncating it."""
    spark = train.sparkSession
    model = PriceModel.fit(
        train.filter(f"fold != {fold}"), "tree", maxDepth=max(depths), leafCol="leaf"
    )
    model_path = f"{create_scratch_folder(spark)}/model"
    model.save(model_path)
    [tree] = read_trees(spark, model_path)
    paths = leaf_paths(tree)
    validation_df = model.pipeline.transform(train.filter(f"fold = {fold}"))
    leaf_stats = (
        validation_df.groupBy("leaf")
        .agg(F.count("*"), F.avg("price"), F.var_pop("price"))
        .collect()
    )

    def compute_mse(depth: int) -> float:
        predictions = [tree[path[min(depth, len(path) - 1)]].mean for path in paths]
        errors = [
            variance + (mean - predictions[int(leaf)]) ** 2
            for leaf, _, mean, variance in leaf_stats
        ]
        return fmean(errors, weights=[count for _, count, _, _ in leaf_stats])

    return {depth: compute_mse(depth) for depth in depths}


def compare_with_details(listings: DataFrame) -> DataFrame:
    """Score two boosted models: one on the eight base features, and one that adds listing details.

    Categories are target-encoded with their smoothed mean training price, which imposes no arbitrary
    order and works at any cardinality. Categories unseen in training get the global mean.
    """
    keep_cols = ["id", "split", "price"]
    category_exprs = (f"nvl({name}, '') AS {name}" for name in DETAIL_CATEGORIES)
    df = materialize(
        listings.selectExpr(
            *keep_cols, *FEATURES, "nvl(accommodates, -1) AS guests", *category_exprs
        )
    )
    train = df.filter("split = 'train'")
    global_mean = train.selectExpr("avg(price)").first()[0]
    if global_mean is None:
        return train.selectExpr(
            *keep_cols, "price AS base_prediction", "price AS detailed_prediction"
        )

    encoding_expr = f"(sum(price) + {double(PRIOR_ROWS * global_mean)}) / (count(*) + {PRIOR_ROWS}) AS typical"
    lookup_tasks = (
        partial(measured, train.groupBy(name).agg(F.expr(encoding_expr)))
        for name in DETAIL_CATEGORIES
    )
    for name, lookup in zip(
        DETAIL_CATEGORIES, run_concurrently(df.sparkSession, lookup_tasks)
    ):
        df = skew_join(df, lookup, [name], "left")
        df = df.withColumn(name, F.expr(f"nvl(typical, {double(global_mean)})")).drop(
            "typical"
        )

    df = materialize(df)
    fit = partial(PriceModel.fit, df.filter("split = 'train'"), "boosted")
    base, detailed = run_concurrently(
        df.sparkSession,
        [fit, partial(fit, extra_inputs=["guests", *DETAIL_CATEGORIES])],
    )
    scored_df = detailed.predict(
        base.predict(df).withColumnRenamed("prediction", "base_prediction")
    )
    return scored_df.selectExpr(
        *keep_cols, "base_prediction", "prediction AS detailed_prediction"
    )
