"""Streaming jobs with append-only output: price quotes and search alerts."""

from functools import partial

from pyspark.sql import DataFrame

from nearstay import schemas
from nearstay.cleaning.feature_rows import clean_feature_rows
from nearstay.functions.geo import NEIGHBORHOOD_KM
from nearstay.jobs.pricing import Pricer
from nearstay.models.saved import load_model
from nearstay.search import SavedSearches
from nearstay.sources.staged import StagedTables
from nearstay.streaming.job import BatchLog, StreamingJob, deduplicate_stream


class PriceQuotes(StreamingJob):
    """Quotes a price for each request. The model is loaded and the neighborhoods are indexed only once."""

    input_schema = schemas.PRICE_REQUESTS
    output_mode = "append"

    def __init__(
        self,
        tables: StagedTables,
        model_path: str,
        folder: str,
        km: float = NEIGHBORHOOD_KM,
    ):
        super().__init__(tables.listings.sparkSession, folder)
        self.pricer = Pricer.prepare(
            tables, partial(load_model, self.spark, model_path), km
        )
        schema = (
            "request_id long, requested_on date, model_id long, predicted_price double"
        )
        self.quotes = BatchLog(self.spark, f"{folder}/quotes", schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.selectExpr("*", "date(requested_at) AS requested_on")

    def apply(self, batch_df: DataFrame, batch_number: int) -> None:
        quotes = self.pricer.quote(batch_df).select(
            "request_id", "requested_on", "model_id", "predicted_price"
        )
        self.quotes.append(quotes, batch_number)

    def result(self) -> DataFrame:
        return self.quotes.read()


class SearchAlerts(StreamingJob):
    """Emits one alert per (saved search, home) pair, using the home's first matching feature line."""

    input_schema = schemas.LINES

    def __init__(self, searches: DataFrame, folder: str):
        super().__init__(searches.sparkSession, folder)
        self.searches = SavedSearches(searches)
        self.alerts = BatchLog(
            self.spark,
            f"{folder}/alerts",
            "search_id long, id long, line_id long, price double",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        hits = self.searches.hits(clean_feature_rows(stream_df))
        return deduplicate_stream(
            hits,
            ["search_id", "id"],
            "min(line_id) AS line_id",
            "min_by(price, line_id) AS price",
        )

    def apply(self, batch_df: DataFrame, batch_number: int) -> None:
        self.alerts.append(batch_df, batch_number)

    def result(self) -> DataFrame:
        return self.alerts.read()
