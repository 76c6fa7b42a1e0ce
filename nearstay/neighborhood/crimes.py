"""Crime metrics near each listing: by category, by year and point-in-time."""

from collections.abc import Sequence
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearstay.functions.geo import NEIGHBORHOOD_KM, is_valid_point
from nearstay.functions.numbers import double, weighted_sum
from nearstay.operators.grid import POINT_COLUMNS
from nearstay.operators.joins import measured, skew_join
from nearstay.operators.ordering import with_running_max
from nearstay.operators.radius import per_place
from nearstay.operators.site_index import SiteIndex, combine
from nearstay.session import run_concurrently
from nearstay.sources.workspace import materialize

# HyperLogLog sketches use 2^14 registers, for a standard error of 0.8%.
SKETCH_BITS = 14


def compute_crime_mix(
    listings: DataFrame, crimes: DataFrame, km: float = NEIGHBORHOOD_KM
) -> DataFrame:
    """Return the nearby crime count, share and most frequent offence per listing and major crime category."""
    points = crimes.selectExpr(*POINT_COLUMNS, "mci", "offence", "1L AS crimes")
    index = SiteIndex.of_points(points, {"crimes": "sum"}, km, by=["mci", "offence"])

    def aggregate_by_category(probes: DataFrame) -> DataFrame:
        # Each location's totals are in one partition. groupBy reuses that partitioning; each window would reshuffle.
        return (
            index.totals(probes)
            .groupBy(*probes.columns, "mci")
            .agg(
                F.expr("sum(crimes) AS crime_count"),
                F.expr("min(struct(-crimes, offence)).offence AS top_offence"),
            )
            .groupBy(probes.columns)
            .agg(
                F.expr("sum(crime_count) AS near_crimes"),
                F.expr("collect_list(struct(mci, crime_count, top_offence)) AS kinds"),
            )
            .selectExpr(*probes.columns, "near_crimes", "inline(kinds)")
        )

    crime_mix = per_place(
        listings.select("id", *POINT_COLUMNS), aggregate_by_category, how="inner"
    )
    return crime_mix.selectExpr(
        "id",
        "mci",
        "crime_count",
        "crime_count / near_crimes AS crime_share",
        "top_offence",
    )


def compute_crime_trend(
    listings: DataFrame,
    crimes: DataFrame,
    years: Sequence[int] = range(2014, 2019),
    km: float = NEIGHBORHOOD_KM,
) -> DataFrame:
    """Return yearly counts of crimes near each listing and the least-squares slope of those counts."""
    conditions = {f"crimes_{year}": f"occurrence_year = {year}" for year in years}
    offsets = [year - fmean(years) for year in years]
    slope = f"try_divide({weighted_sum(list(conditions), offsets)}, {double(sum(d * d for d in offsets))})"
    conditions["crimes_other_years"] = (
        f"({' OR '.join(conditions.values())}) IS NOT TRUE"
    )

    points = crimes.selectExpr(
        *POINT_COLUMNS,
        *(f"bigint({cond}) AS {name}" for name, cond in conditions.items()),
    )
    return (
        SiteIndex.of_points(points, dict.fromkeys(conditions, "sum"), km)
        .attach(listings.select("id", *POINT_COLUMNS))
        .selectExpr("id", *(f"nvl({name}, 0) AS {name}" for name in conditions))
        .selectExpr("*", f"{slope} AS yearly_trend")
    )


def count_crimes_as_of_scrape(
    scrapes: DataFrame, crimes: DataFrame, km: float = NEIGHBORHOOD_KM
) -> DataFrame:
    """Count nearby crimes reported before each scrape date, in total and over the preceding 365 days."""
    scrapes = materialize(
        scrapes.select("id", "scraped_on", *POINT_COLUMNS).dropDuplicates(
            ["id", "scraped_on"]
        )
    )
    reports = crimes.selectExpr(*POINT_COLUMNS, "date(reported_at) AS day")
    # Reports between consecutive cutoff dates are equivalent for every scrape, so pre-aggregate them by period.
    cutoffs = scrapes.selectExpr("explode(array(scraped_on, scraped_on - 365)) AS day")
    days = cutoffs.selectExpr("day", "day AS cutoff").union(
        reports.selectExpr("day", "null")
    )
    days = days.groupBy("day").agg(F.max("cutoff").alias("cutoff"))
    periods = with_running_max(days, [], ["day"], "cutoff").selectExpr(
        "day", f"nvl(unix_date(nvl(cutoff, cutoff_before)), {-(2**31)}) AS period_start"
    )
    points = skew_join(reports, measured(periods), ["day"]).selectExpr(
        *POINT_COLUMNS, "period_start", "1L AS crimes"
    )
    index = SiteIndex.of_points(points, {"crimes": "sum"}, km, by=["period_start"])

    before_scrape = "period_start < unix_date(scraped_on)"
    conditions = {
        "crimes_known": before_scrape,
        "crimes_last_365_days": f"{before_scrape} AND period_start >= unix_date(scraped_on) - 365",
    }

    def count_prior_crimes(probes: DataFrame) -> DataFrame:
        count_exprs = [
            f"if({cond}, crimes, 0) AS {name}" for name, cond in conditions.items()
        ]
        matches = [
            df.filter(before_scrape).selectExpr(*probes.columns, *count_exprs)
            for df in index.matches(probes)
        ]
        return combine(matches, probes.columns, dict.fromkeys(conditions, "sum"))

    return per_place(scrapes, count_prior_crimes, ["scraped_on"]).selectExpr(
        "id", "scraped_on", *(f"nvl({name}, 0) AS {name}" for name in conditions)
    )


def estimate_distinct_incidents(
    listings: DataFrame, crimes: DataFrame, km: float = NEIGHBORHOOD_KM
) -> DataFrame:
    """Estimate the number of distinct incidents near each listing.

    Nearly all incidents have a single location and are counted exactly. Only incidents with
    multiple locations risk being double-counted, so only those use HyperLogLog sketches.
    """
    offences = crimes.filter(f"event_id IS NOT NULL AND {is_valid_point()}").select(
        "event_id", *POINT_COLUMNS
    )
    incidents = materialize(
        offences.groupBy("event_id").agg(
            *(F.min(name).alias(name) for name in POINT_COLUMNS),
            F.expr(
                "min(latitude) < max(latitude) OR min(longitude) < max(longitude) AS scattered"
            ),
        )
    )

    def build_exact_index() -> SiteIndex:
        points = incidents.filter("NOT scattered").selectExpr(
            *POINT_COLUMNS, "1L AS incidents"
        )
        return SiteIndex.of_points(points, {"incidents": "sum"}, km)

    def build_sketch_index() -> SiteIndex:
        multi_location_ids = measured(incidents.filter("scattered").select("event_id"))
        # A shuffle join would send all duplicates of an offence to one task, so deduplicate unless broadcasting.
        candidates = (
            offences if multi_location_ids.fits_broadcast() else offences.distinct()
        )
        sites = (
            skew_join(candidates, multi_location_ids, ["event_id"], "semi")
            .groupBy(*POINT_COLUMNS)
            .agg(F.hll_sketch_agg("event_id", SKETCH_BITS).alias("sketch"))
        )
        return SiteIndex(sites, {"sketch": "hll_union_agg"}, km)

    exact_index, sketch_index = run_concurrently(
        crimes.sparkSession, [build_exact_index, build_sketch_index]
    )

    def join_index_totals(probes: DataFrame) -> DataFrame:
        return exact_index.totals(probes).join(
            sketch_index.totals(probes), probes.columns, "full"
        )

    return per_place(
        listings.select("id", *POINT_COLUMNS), join_index_totals
    ).selectExpr(
        "id",
        "nvl(incidents, 0) + nvl(hll_sketch_estimate(sketch), 0) AS approx_incidents",
    )
