"""Test queries against hand-computed results for a synthetic town located along a single meridian."""

import math
from datetime import date, datetime

import pytest

from nearstay.plans.catalog import QUERIES
from tests.helpers import assert_rows, crime, make_line_records, write_data_dir

JUNE = date(2018, 6, 1)


def at(km):
    return {"latitude": math.degrees(km / 6371), "longitude": 10.0}


def listing(listing_id, coordinates, price, rating=None, location_score=None, **fields):
    scores = {"review_scores_rating": rating, "review_scores_location": location_score}
    return (
        {"id": listing_id, "price": price, "bedrooms": 1, "scraped_on": JUNE}
        | coordinates
        | scores
        | fields
    )


def business(business_id, km, categories, stars, review_count=10, is_open=1):
    details = {
        "categories": categories,
        "stars": stars,
        "review_count": review_count,
        "is_open": is_open,
    }
    return (
        {"business_id": business_id, "city": "Toronto", "state": "ON"}
        | at(km)
        | details
    )


def offence(object_id, km, year, reported_at, **fields):
    return crime(
        object_id=object_id,
        occurrence_year=year,
        reported_at=reported_at,
        **at(km),
        **fields
    )


def make_search(search_id, min_crime):
    ratings = {
        "min_business_rating": 4,
        "max_business_rating": 5,
        "min_review_rating": 90,
        "max_review_rating": 100,
    }
    return {"search_id": search_id, "min_crime": min_crime, "max_crime": 20} | ratings


def model(model_id, weights, intercept=0.0):
    return {
        "model_id": model_id,
        "num_features": 8,
        "weights": weights,
        "intercept": intercept,
    }


def compute_error_metrics(*residuals):
    count = len(residuals)
    return (
        count,
        sum(r * r for r in residuals) / count,
        sum(map(abs, residuals)) / count,
        sum(residuals) / count,
    )


TOWN_TABLES = {
    "listings": [
        *(
            listing(1, at(0), price, scraped_on=date(2018, month, 1))
            for month, price in enumerate(
                ["$85.00", "85", "N/A", "$100.00", "$85.00"], 1
            )
        ),
        listing(1, at(0), "$100.00", 90, 8, amenities='{Wifi,"Hot, water",Wifi}'),
        listing(2, at(0), "$200.00", 80, 10, amenities="{Wifi}"),
        listing(3, at(1.5), "$400.00"),
        listing(4, at(10), "$1,000.00", 70, 6, amenities="{Pool}"),
        listing(
            5, {"latitude": 403.0, "longitude": 10.0}, "$60.00", amenities="{wifi}"
        ),
    ],
    "businesses": [
        business(1, 1, "Pizza, Bars, Pizza", 4),
        business(2, -1.999, "Pizza, Food Trucks", 2, review_count=1000),
        business(3, -2.001, "Bars", 1),
        business(4, 0.5, "Bars", None, is_open=0),
    ],
    "crimes": [
        *(offence(i, 0.2, 2014, datetime(2017, 6, 1)) for i in range(10, 40)),
        *(
            offence(
                i, 0.4, 2018, datetime(2018, 6, 1), mci="Assault", offence="bB"[i % 2]
            )
            for i in range(40, 60)
        ),
        offence(5, 0.6, 2013, datetime(2017, 5, 31, 23, 59, 59)),
        offence(3, 11, 2016, datetime(2018, 5, 31, 23, 59, 59)),
        offence(2, 0, 2016, datetime(2016, 1, 1)) | {"longitude": 370.0},
        offence(1, 0, 2016, datetime(2016, 1, 1)) | {"latitude": math.nan},
    ],
    "price_requests": [
        {"request_id": 1, "bathrooms": 1, "bedrooms": 1, "beds": 4} | at(0),
        {"request_id": 2, "bathrooms": 1, "bedrooms": 1, "beds": 1} | at(10),
        {"request_id": 3, "bedrooms": math.nan} | at(0),
    ],
    "feature_lines": make_line_records(
        "1,1,1,1,0,1,95,10,1,10,50,4.5",
        "2,1,1,1,1,1,95,10,1,15,100,4.5",
        "3,-1,180,1.0,1,1,95,10,1,15,100,4.5",
        "4,86,0,2,4,2,100,10,1,15,250,4.5",
        "1,1,1,1,0,1,95,10,1,19,40,4.5",
        "5,1,1,1,1,1,95,10,1,15,1000,4.5",
    ),
    "saved_searches": [make_search(1, 10), make_search(2, math.nan)],
    "saved_models": [
        model(1, [1.0] * 8),
        model(2, [0.0] * 8, 100.0),
        model(3, [1.0] * 8),
        model(4, [1.0] * 7),
    ],
}

# Expected rows for each query, after applying its filter from RESULT_FILTERS, if any.
EXPECTED = {
    "crime_hotspots": [(5, *at(0.6).values(), 1, 51), (3, *at(11).values(), 1, 1)],
    "crime_clusters": [
        (10, 30, "core", 10),
        (40, 20, "core", 10),
        (5, 1, "border", 10),
        (3, 1, "noise", None),
    ],
    "crime_mix_per_listing": [
        *(
            (listing_id, "Major Theft", 31, 31 / 51, "Theft")
            for listing_id in (1, 2, 3)
        ),
        *((listing_id, "Assault", 20, 20 / 51, "B") for listing_id in (1, 2, 3)),
        (4, "Major Theft", 1, 1.0, "Theft"),
    ],
    "crime_trend_per_listing": [
        *((listing_id, 30, 0, 0, 0, 20, 1, -2.0) for listing_id in (1, 2, 3)),
        (4, 0, 0, 1, 0, 0, 0, 0.0),
        (5, 0, 0, 0, 0, 0, 0, 0.0),
    ],
    "crimes_before_scrape": [
        *((1, date(2018, month, 1), 31, 31) for month in range(1, 6)),
        *((listing_id, JUNE, 31, 30) for listing_id in (1, 2, 3)),
        (4, JUNE, 1, 1),
        (5, JUNE, 0, 0),
    ],
    "business_mix_per_listing": [
        *((listing_id, "Pizza", 2, 3.0, 1.0) for listing_id in (1, 2)),
        *((listing_id, "Bars", 2, 4.0, 0.5) for listing_id in (1, 2, 3)),
        (3, "Pizza", 1, 4.0, 0.5),
    ],
    "isolated_listings": [
        (4, "no_business", 9.0, 1.0),
        (5, "invalid_point", None, None),
    ],
    "weighted_neighborhood_features": [
        *(
            (listing_id, 30 * 0.9 + 20 * 0.8 + 0.7, 0.5005, (5 * 4 + 0.5 * 2) / 5.5)
            for listing_id in (1, 2)
        ),
        (3, 30 * 0.35 + 20 * 0.45 + 0.55, 0.75, 4.0),
        (4, 0.5, 0.0, None),
        (5, 0.0, 0.0, None),
    ],
    "neighbor_review_gap": [
        (1, 1, 90.0, 80.0, 8.0, 10.0, 10.0),
        (2, 1, 80.0, 90.0, 10.0, 8.0, -10.0),
        (3, 2, None, 85.0, None, 9.0, None),
        (4, 0, 70.0, None, 6.0, None, None),
        (5, 0, None, None, None, None, None),
    ],
    "comparable_prices": [
        (1, 3, 150.0, 200.0, 300.0),
        (2, 0, None, None, None),
        (3, 0, None, None, None),
    ],
    "price_map": [
        (0, 1280, 2, 3.0 + 85 + 9 + 2 + 51 + 4),
        (1, 1280, 1, 154.0),
        (11, 1280, 1, None),
    ],
    "profile_features": [
        ("bathrooms", 5, 1.0, 2.0, 1.2, 2),
        ("price", 5, 40.0, 250.0, 108.0, 4),
    ],
    "coordinate_quality": [
        ("listings", 10, 0, 1, 0, 9, 3, 0.0, 10.0, 7),
        ("businesses", 4, 0, 0, 0, 4, 4, *at(-2.001).values(), 1),
        ("crimes", 54, 1, 1, 0, 52, 4, *at(0.2).values(), 30),
        ("price_requests", 3, 0, 0, 0, 3, 2, 0.0, 10.0, 2),
    ],
    "listing_price_history": [
        (1, date(2018, 1, 1), date(2018, 4, 1), 85.0, None, 2),
        (1, date(2018, 4, 1), date(2018, 5, 1), 100.0, 85.0, 1),
        (1, date(2018, 5, 1), JUNE, 85.0, 100.0, 1),
        (1, JUNE, None, 100.0, 85.0, 1),
        *(
            (listing_id, JUNE, None, price, None, 1)
            for listing_id, price in enumerate([200.0, 400.0, 1000.0, 60.0], 2)
        ),
    ],
    "amenity_prices": [
        ("Wifi", 2, 150.0, 230.0),
        ("Hot, water", 1, 100.0, 220.0),
        ("wifi", 1, 60.0, 700 / 3),
    ],
    "price_by_neighborhood_decile": [
        ("num_businesses_in_neighborhood", 1, 5, 1.0, 1.0, 108.0, 100.0),
        ("avg_business_rating", 1, 5, 4.5, 4.5, 108.0, 100.0),
        ("num_crimes_in_neighborhood", 1, 1, 10.0, 10.0, 50.0, 50.0),
        ("num_crimes_in_neighborhood", 3, 3, 15.0, 15.0, 150.0, 100.0),
        ("num_crimes_in_neighborhood", 9, 1, 19.0, 19.0, 40.0, 40.0),
    ],
    "map_tile_summary": [
        *(
            (*tile, 2, 70.0, 17.0)
            for tile in [(8, 128, 127), (11, 1029, 1018), (14, 8237, 8146)]
        ),
        *(
            (*tile, 1, 100.0, 15.0)
            for tile in [(8, 255, 128), (11, 2047, 1029), (14, 16383, 8237)]
        ),
    ],
    "request_feature_drift": [
        ("bedrooms", 5, 2, 1.2, 1.0, 0, 0.4),
        ("beds", 5, 2, 1.2, 2.5, 1, 0.5),
    ],
    "recommend_for_searches": [
        (1, 2, 2, 1.0, 1.0, 100.0),
        (1, 3, 3, -1.0, 180.0, 100.0),
        (1, 5, 1, 1.0, 1.0, 40.0),
    ],
    "search_summaries": [
        (1, 3, 3, 40.0, 100.0, 100.0, 1, 0, 1),
        (2, 0, 0, None, None, None, 4, 0, 0),
    ],
    "best_value_per_search": [
        (1, 1, 1, 40.0, 131.5, 91.5),
        *((1, i, i, 100.0, 128.5, 28.5) for i in (2, 3)),
    ],
    "model_error_by_segment": [
        *(
            (*segment, *compute_error_metrics(-72.5, -91.5))
            for segment in [("studio", "budget"), ("studio", "all"), ("all", "budget")]
        ),
        *(
            (*segment, *compute_error_metrics(-28.5, -28.5))
            for segment in [("small", "middle"), ("small", "all"), ("all", "middle")]
        ),
        *(
            (*segment, *compute_error_metrics(111.5))
            for segment in [("large", "premium"), ("large", "all"), ("all", "premium")]
        ),
        ("all", "all", *compute_error_metrics(-72.5, -28.5, -28.5, 111.5, -91.5)),
    ],
    "saved_model_errors": [
        (3, True, 5, 5537.05, 66.5, -21.9, 1),
        (1, True, 5, 5537.05, 66.5, -21.9, 2),
        (2, True, 5, 5720.0, 52.0, 8.0, 3),
        (4, False, 0, None, None, None, None),
    ],
    "scale_by_observed_maxima": [
        (1, 0.5, 0.25, 2.0, 0.85, 0.9, 3.0, 51 / 19, 3 / 4.5),
        (2, 0.5, 0.25, 0.5, 0.7, 0.6, 0.0, 1 / 19, None),
        (3, None, None, None, 0.85, 0.9, 3.0, 51 / 19, 3 / 4.5),
    ],
}
RESULT_FILTERS = {
    "profile_features": "feature IN ('bathrooms', 'price')",
    "request_feature_drift": "feature LIKE 'bed%'",
}


@pytest.fixture(scope="module")
def town(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("town"), **TOWN_TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_results(spark, town, name):
    assert_rows(
        QUERIES[name](spark, town).filter(RESULT_FILTERS.get(name, "true")),
        EXPECTED[name],
    )


def test_extreme_outlier_does_not_affect_mean_of_other_rows(spark, tmp_path):
    listings = [
        listing(1, at(0), "-1e18", 1e18, 9, amenities="{Pool}"),
        listing(2, at(0), "90", 90, 9),
    ]
    input_dir = write_data_dir(
        tmp_path, listings=[*listings, listing(3, at(1), "92", 92, 9)]
    )
    assert (
        QUERIES["neighbor_review_gap"](spark, input_dir)
        .filter("id = 1")
        .first()
        .neighbor_rating
        == 91
    )
    assert QUERIES["amenity_prices"](spark, input_dir).first().mean_price_without == 91
