"""Report rejected input lines with their reasons, and count kept and rejected lines per file."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearstay import schemas
from nearstay.cleaning import businesses, crimes, feature_rows, listings
from nearstay.operators.joins import union_all
from nearstay.sources import raw

SOURCES = ("listing_lines", "business_lines", "crime_lines", "feature_lines")


def get_rejected_lines(
    deliveries: Mapping[str, DataFrame],
    scope: businesses.Scope = businesses.DEFAULT_SCOPE,
) -> DataFrame:
    """Return the lines that cleaning rejects from any of the `SOURCES`, with their `source` and `reason`."""
    source_configs = {
        "listing_lines": (raw.scan_listings, listings.REJECTIONS),
        "business_lines": (
            raw.scan_businesses,
            businesses.build_rejection_rules(scope),
        ),
        "crime_lines": (raw.scan_crimes, crimes.REJECTION_RULES),
        "feature_lines": (raw.scan_features, feature_rows.REJECTIONS),
    }
    annotated_dfs = []
    for source, lines in deliveries.items():
        scan, rules = source_configs[source]
        audit_cols = {"source": F.lit(source), "reason": _first_rejection_reason(rules)}
        annotated_dfs.append(
            scan(lines)
            .withColumns(audit_cols)
            .select(*schemas.LINES.names, *audit_cols)
        )
    return (
        union_all(annotated_dfs)
        .filter("reason IS NOT NULL")
        .select("source", "line_id", "file_name", "reason", "line")
    )


def count_per_file(
    deliveries: Mapping[str, DataFrame], rejected: DataFrame
) -> DataFrame:
    """Count kept and rejected lines per file without parsing them."""
    source_dfs = [
        lines.select(F.lit(source).alias("source"), "file_name", "line_id")
        for source, lines in deliveries.items()
    ]
    return (
        union_all([*source_dfs, rejected.select("source", "file_name", "reason")])
        .groupBy("source", "file_name")
        .agg(
            F.expr("count(line_id) - count(reason) AS kept"),
            F.expr("count(reason) AS rejected"),
        )
    )


def _first_rejection_reason(rules: Mapping[str, Column | str]) -> Column:
    predicates = (
        F.expr(predicate) if isinstance(predicate, str) else predicate
        for predicate in rules.values()
    )
    return F.coalesce(
        *(F.when(predicate, reason) for predicate, reason in zip(predicates, rules))
    )
