"""Streaming upserts into the current listings table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearstay import schemas
from nearstay.cleaning.listings import clean_listings
from nearstay.sources.keyed_table import KeyedTable
from nearstay.streaming.job import StreamingJob


class ListingUpserts(StreamingJob):
    """Upserts each listing's latest valid record by `line_id`, and counts its `versions`."""

    input_schema = schemas.LINES

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = schemas.schema(
            *schemas.LISTINGS, line_id=schemas.LONG, versions=schemas.LONG
        )
        self.table = KeyedTable(spark, f"{folder}/listings", schema, ["id"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            clean_listings(stream_df)
            .groupBy("id")
            .agg(
                F.expr("max_by(struct(*), line_id) AS latest"),
                F.count("*").alias("versions"),
            )
            .select("latest.*", "versions")
        )

    def apply(self, batch_df: DataFrame, batch_number: int) -> None:
        self.table.commit(batch_df, batch_number)

    def result(self) -> DataFrame:
        return self.table.read()
