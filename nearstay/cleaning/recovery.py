"""Recover multiline listing records whose quoted fields contain line breaks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearstay import schemas
from nearstay.cleaning.listings import clean_listings
from nearstay.functions.delimited import (
    quote_count,
    split_outside_quotes,
    strip_carriage_return,
)
from nearstay.operators.joins import measured, skew_join
from nearstay.operators.ordering import with_running_max
from nearstay.sources.workspace import materialize


def recover_listings(lines: DataFrame) -> DataFrame:
    """Reassemble and clean multiline records. Each record takes the `line_id` of its first line.

    A multiline record starts and ends on lines with an odd number of quotes, and the lines in
    between have none. Every matching sequence is tried, so a truncated line doesn't affect other records.
    """
    reassembled = materialize(_reassemble_multiline_records(lines))
    line_counts = reassembled.select("line_id", "line_count")
    return line_counts.join(clean_listings(reassembled), "line_id")


def _reassemble_multiline_records(lines: DataFrame) -> DataFrame:
    fragments = lines.selectExpr("*", f"{quote_count('line')} AS quotes").selectExpr(
        "file_name",
        "line_id",
        "quotes",
        "if(quotes > 0, line_id, null) AS quoted_line",
        f"if(quotes = 0 OR quotes % 2 = 1, {strip_carriage_return('line')}, null) AS text",
    )
    fragments = with_running_max(fragments, ["file_name"], ["line_id"], "quoted_line")
    fragments = materialize(
        fragments.filter("text IS NOT NULL").withColumnRenamed(
            "quoted_line_before", "opener"
        )
    )

    unbalanced = fragments.filter("quotes > 0")
    # Middle lines fall inside one field, so the first and last lines determine the field count. Checking
    # it first avoids collecting a long run of unquoted lines after a truncated line into a single row.
    field_count = f"array_size({split_outside_quotes('concat(head, tail)')})"
    boundaries = measured(
        unbalanced.selectExpr("line_id AS opener", "text AS head")
        .join(unbalanced.selectExpr("opener", "text AS tail"), "opener")
        .filter(f"{field_count} = {len(schemas.RAW_LISTINGS)}")
    )
    middle_lines = (
        skew_join(fragments.filter("quotes = 0"), boundaries, ["opener"], "semi")
        .groupBy("opener")
        .agg(F.expr("sort_array(collect_list(struct(line_id, text))).text AS middle"))
    )
    return (
        boundaries.rows.join(middle_lines, "opener", "left")
        .selectExpr(
            "opener", "concat(array(head), nvl(middle, array()), array(tail)) AS texts"
        )
        .selectExpr(
            "opener AS line_id",
            "size(texts) AS line_count",
            r"array_join(texts, '\n') AS line",
        )
    )
