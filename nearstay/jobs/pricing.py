"""Predict home prices from location and room counts alone."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearstay import schemas
from nearstay.cleaning.feature_rows import filter_valid_rows
from nearstay.functions.geo import NEIGHBORHOOD_KM, is_valid_point
from nearstay.jobs.feature_build import build_features
from nearstay.models.price_model import PriceModel
from nearstay.models.saved import LinearWeights, Model, load_model
from nearstay.neighborhood.features import Neighborhoods
from nearstay.operators.radius import within_radius
from nearstay.session import run_concurrently, create_local_df
from nearstay.sources.lines import RawFiles
from nearstay.sources.staged import (
    StagedTables,
    read_staged_tables,
    resolve_staged_radius,
)
from nearstay.sources.tables import export_results


@dataclass(frozen=True)
class Pricer:
    """A price model and the neighborhood index used to derive features for new homes."""

    neighborhoods: Neighborhoods
    model: Model

    @classmethod
    def prepare(
        cls,
        tables: StagedTables,
        get_model: Callable[[], Model],
        km: float = NEIGHBORHOOD_KM,
    ) -> "Pricer":
        """Build the neighborhood index concurrently with loading or training the model."""
        return cls(
            *run_concurrently(
                tables.listings.sparkSession,
                [partial(Neighborhoods, *tables, km), get_model],
            )
        )

    def quote(self, homes: DataFrame) -> DataFrame:
        """Add `model_id` and `predicted_price` to homes with coordinates, bathrooms, bedrooms and beds.

        New homes have no reviews, so their scores are imputed from the neighborhood mean. The price is null
        if there is no reviewed listing or no rated business nearby. Nearby crime records are not required.
        """
        return self.model.predict(self.neighborhoods.describe(homes)).select(
            *homes.columns,
            F.lit(self.model.model_id).cast("long").alias("model_id"),
            F.col("prediction").alias("predicted_price"),
        )


def predict_home_price(
    tables: StagedTables,
    model: Model,
    latitude: float,
    longitude: float,
    bathrooms: float,
    bedrooms: float,
    beds: float,
    km: float = NEIGHBORHOOD_KM,
) -> float | None:
    """Predict the price of a single home, indexing only the rows within `km` of it."""
    nearby_tables = (within_radius(df, latitude, longitude, km) for df in tables)
    request = (1, None, latitude, longitude, bedrooms, bathrooms, beds)
    requests = create_local_df(
        tables.listings.sparkSession, [request], schemas.PRICE_REQUESTS
    )
    return (
        Pricer(Neighborhoods(*nearby_tables, km), model)
        .quote(requests)
        .first()
        .predicted_price
    )


def price_requests(
    requests: DataFrame,
    staged_path: str,
    model_path: str,
    output: str,
    km: float | None = None,
) -> DataFrame:
    """Price each request with a saved model, write the predictions as CSV and return them.

    Uses the radius the tables were staged with. Passing a different `km` is an error.
    """
    spark = requests.sparkSession
    tables = read_staged_tables(spark, staged_path)
    km = resolve_staged_radius(spark, staged_path, km)
    pricer = Pricer.prepare(tables, partial(load_model, spark, model_path), km)
    return export_results(
        pricer.quote(requests).select("request_id", "model_id", "predicted_price"),
        output,
    )


def build_quotes_from_raw_files(
    spark: SparkSession,
    raw: RawFiles,
    requests: DataFrame,
    output: str,
    km: float = NEIGHBORHOOD_KM,
) -> DataFrame:
    """Build features, fit a linear model on all valid rows and use it to price the requests.

    Writes the `staged`, `features`, `model` and `quotes` directories under `output`.
    """
    training_df = filter_valid_rows(build_features(spark, raw, output, km))
    num_training_rows = training_df.count()

    def fit_and_reload() -> Model:
        if not num_training_rows:
            return LinearWeights()
        PriceModel.fit(training_df, "linear").save(f"{output}/model")
        return PriceModel.load(f"{output}/model")

    quotes = Pricer.prepare(
        read_staged_tables(spark, f"{output}/staged"), fit_and_reload, km
    ).quote(requests)
    results = quotes.selectExpr(
        "request_id", f"{num_training_rows}L AS training_rows", "predicted_price"
    )
    return export_results(results, f"{output}/quotes")


def predict_location_prices(
    tables: StagedTables, model: Model, cells_per_degree: int = 128
) -> DataFrame:
    """Predict the price of a standard home at the center of each grid cell that contains a listing."""
    cells = (
        tables.listings.filter(is_valid_point())
        .groupBy(
            F.expr(f"int(floor({cells_per_degree} * latitude)) AS cell_row"),
            F.expr(f"int(floor({cells_per_degree} * longitude)) AS cell_col"),
        )
        .agg(F.count("*").alias("homes"))
    )
    standard_homes = cells.selectExpr(
        "*",
        f"(cell_row + 0.5D) / {cells_per_degree} AS latitude",
        f"(cell_col + 0.5D) / {cells_per_degree} AS longitude",
        *(f"1D AS {column}" for column in ("bathrooms", "bedrooms", "beds")),
    )
    pricer = Pricer(Neighborhoods(*tables), model)
    return pricer.quote(standard_homes).select(*cells.columns, "predicted_price")
