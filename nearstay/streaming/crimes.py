"""Streaming crime counts. Each complete offence record is counted once, regardless of arrival time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearstay import schemas
from nearstay.cleaning.crimes import drop_incomplete_crimes
from nearstay.functions.geo import NEIGHBORHOOD_KM, is_valid_point
from nearstay.operators.grid import POINT_COLUMNS
from nearstay.operators.radius import GridPrefilter, per_place
from nearstay.operators.site_index import SiteIndex
from nearstay.schemas import DATE, DOUBLE, LONG, TEXT
from nearstay.sources.keyed_table import KeyedTable
from nearstay.sources.workspace import materialize
from nearstay.streaming.job import StreamingJob, deduplicate_stream

# A report is late if it is filed more than this many days after the offence.
LATE_AFTER_DAYS = 30


class CrimeCounts(StreamingJob):
    """Maintains the nearby crime count and latest report date for each of a fixed set of listings."""

    input_schema = schemas.CRIME_REPORTS

    def __init__(self, listings: DataFrame, folder: str, km: float = NEIGHBORHOOD_KM):
        super().__init__(listings.sparkSession, folder)
        self.km = km
        schema = schemas.schema(
            id=LONG,
            latitude=DOUBLE,
            longitude=DOUBLE,
            crime_count=LONG,
            last_reported_on=DATE,
        )
        self.table = KeyedTable(self.spark, f"{folder}/counts", schema, ["id"])
        self.table.create(
            listings.selectExpr(
                "id",
                *POINT_COLUMNS,
                "0L AS crime_count",
                "date(null) AS last_reported_on",
            )
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        offences = drop_incomplete_crimes(stream_df).filter(is_valid_point())
        return deduplicate_stream(
            offences,
            ["object_id", *POINT_COLUMNS],
            "date(max(reported_at)) AS reported_on",
        )

    def apply(self, batch_df: DataFrame, batch_number: int) -> None:
        points = batch_df.selectExpr(*POINT_COLUMNS, "1L AS crimes", "reported_on")
        crime_index = SiteIndex.of_points(
            points, {"crimes": "sum", "reported_on": "max"}, self.km
        )
        candidate_listings = materialize(
            GridPrefilter(points, self.km).rows_in(self.table.read(batch_number - 1))
        )
        updates = per_place(
            candidate_listings, crime_index.totals, how="inner"
        ).selectExpr(
            "id",
            *POINT_COLUMNS,
            "crime_count + crimes AS crime_count",
            "greatest(last_reported_on, reported_on) AS last_reported_on",
        )
        self.table.commit(updates, batch_number)

    def result(self) -> DataFrame:
        return self.table.read().drop(*POINT_COLUMNS)


class MonthlyCrimes(StreamingJob):
    """Maintains counts of offences and late reports by month, division and crime category."""

    input_schema = schemas.CRIME_REPORTS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = schemas.schema(
            month_start=DATE,
            division=TEXT,
            mci=TEXT,
            crime_count=LONG,
            late_reports=LONG,
        )
        self.table = KeyedTable(
            spark, f"{folder}/months", schema, ["month_start", "division", "mci"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        offences = drop_incomplete_crimes(stream_df).filter("occurred_at IS NOT NULL")
        return deduplicate_stream(
            offences.selectExpr(
                "*", "trunc(date(occurred_at), 'month') AS month_start"
            ),
            ["object_id", *self.table.keys],
            f"max(reported_at > occurred_at + INTERVAL {LATE_AFTER_DAYS} DAYS) AS is_late",
        )

    def apply(self, batch_df: DataFrame, batch_number: int) -> None:
        keys = self.table.keys
        batch_counts = batch_df.groupBy(keys).agg(
            F.expr("count(*) AS added"), F.expr("count_if(is_late) AS late")
        )
        updates = batch_counts.join(
            self.table.read(batch_number - 1), keys, "left"
        ).selectExpr(
            *keys,
            "nvl(crime_count, 0) + added AS crime_count",
            "nvl(late_reports, 0) + late AS late_reports",
        )
        self.table.commit(updates, batch_number)

    def result(self) -> DataFrame:
        return self.table.read()
