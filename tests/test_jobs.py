"""End-to-end job tests on small inputs. The listings, businesses, crimes and malformed lines are synthetic."""

import json
from pathlib import Path

import pytest

from nearstay import cli, schemas
from nearstay.cleaning.crimes import clean_crimes
from nearstay.cleaning.feature_rows import read_feature_rows
from nearstay.cleaning.listings import clean_listings
from nearstay.cleaning.quarantine import get_rejected_lines
from nearstay.cleaning.recovery import recover_listings
from nearstay.jobs import deliveries, feature_build
from nearstay.jobs.crime_refresh import CrimeStore
from nearstay.jobs.feature_build import ResumableBuild
from nearstay.jobs.pricing import Pricer, build_quotes_from_raw_files
from nearstay.models.price_model import PriceModel
from nearstay.models.saved import LinearWeights
from nearstay.neighborhood.features import Neighborhoods, crime_totals
from nearstay.sources.lines import RawFiles, read_lines
from nearstay.sources.staged import export_staged_tables, read_staged_tables
from tests.helpers import (
    CRIME_HEADER,
    LISTING_HEADER,
    assert_rows,
    crime,
    make_crime_line,
    get_file_mtimes,
    make_lines_df,
    make_listing_line,
    table,
)

ROOM_COUNTS = {"bathrooms": 1, "bedrooms": 1, "beds": 1}

# Along a meridian, 0.0179 degrees are just under 2 km and 0.0180 degrees just over.
FEATURE_ROWS = [
    (1, 43.7, -79.4, 1.0, 1.0, 1.0, 96.0, 10.0, 2, 3, 100.0, 4.5),
    (2, 43.701, -79.4, 1.0, 1.0, 1.0, 92.0, 8.0, 3, 2, 1200.0, 3.5),
]


def home(listing_id, latitude, longitude, price, rating, location_score):
    scores = {"review_scores_rating": rating, "review_scores_location": location_score}
    return make_listing_line(
        id=listing_id,
        latitude=latitude,
        longitude=longitude,
        price=price,
        **ROOM_COUNTS,
        **scores,
    )


def business(**fields):
    defaults = {
        "city": "Toronto",
        "state": "ON",
        "categories": "Pizza",
        "latitude": 43.7,
        "longitude": -79.4,
    }
    return json.dumps(defaults | fields)


@pytest.fixture(scope="module")
def raw(tmp_path_factory):
    files = {
        "listings/first.csv": [
            LISTING_HEADER,
            home(1, 43.9, -79.4, "$10.00", 50, 5),
            home(2, 43.701, -79.4, '"$1,200.00"', 92, 8) + "\r",
            make_listing_line(id=5, street='"cut off'),
            home(3, 43.8, -79.2, "$80.00", 80, 7),
            make_listing_line(id=6, price="N/A"),
        ],
        "listings/second.csv": [
            LISTING_HEADER,
            home(1, 43.7, -79.4, "$100.00", 96, 10),
            home(4, 43.6, -79.55, "$60.00", 70, 6),
            make_listing_line(id=7) + ",",
            make_listing_line(id="7.0"),
        ],
        "businesses/all.json": [
            business(stars=4, is_open=0),
            business(latitude=43.7179, stars=5.0),
            business(latitude=43.718, stars=1.5),
            business(latitude=43.6, longitude=-79.55, stars=3.0),
            business(city="toronto"),
            business(categories="Food Trucks"),
            business()[:-1],
        ],
        "crimes/all.csv": [
            CRIME_HEADER,
            make_crime_line(latitude=43.705),
            make_crime_line(latitude=43.705) + ",a thirtieth field",
            CRIME_HEADER + "\r",
            make_crime_line(latitude=43.6825, offence='"Theft, Over"'),
            make_crime_line(latitude=43.8, longitude=-79.2),
            make_crime_line(latitude="unknown"),
            make_crime_line(mci='""'),
            make_crime_line()[:30],
        ],
    }
    raw_dir = tmp_path_factory.mktemp("raw")
    for name, lines in files.items():
        (raw_dir / name).parent.mkdir(exist_ok=True)
        (raw_dir / name).write_text("\n".join(lines) + "\n")
    return RawFiles(*(str(raw_dir / source) for source in RawFiles._fields))


@pytest.fixture(scope="module")
def built(spark, raw, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("built"))
    cli.main(
        [
            "build",
            *(f"--{source}={path}" for source, path in raw._asdict().items()),
            "--output",
            output_dir,
        ]
    )
    return output_dir


def read_csv_lines(directory):
    return sorted(
        line
        for part in Path(directory).glob("part-*")
        for line in part.read_text().splitlines()
    )


def test_builds_feature_table_from_text_files(built):
    assert read_csv_lines(f"{built}/features") == [
        ",".join(map(str, row)) for row in FEATURE_ROWS
    ]


def test_training_pricing_and_search_read_build_output(spark, built, tmp_path, capsys):
    features_arg = f"--features={built}/features"
    model_arg = f"--model={tmp_path}/model"
    cli.main(["train", features_arg, model_arg, "--kind", "tree"])
    assert "train" in capsys.readouterr().out

    request = {"latitude": 43.7, "longitude": -79.4, **ROOM_COUNTS}
    cli.main(
        [
            "quote",
            f"--staged={built}/staged",
            model_arg,
            *(f"--{key}={value}" for key, value in request.items()),
        ]
    )
    assert capsys.readouterr().out == "100.0\n"

    table(spark, schemas.PRICE_REQUESTS, {"request_id": 9, **request}).write.parquet(
        f"{tmp_path}/requests"
    )
    path_args = [
        f"--requests={tmp_path}/requests",
        f"--staged={built}/staged",
        f"--output={tmp_path}/quotes",
    ]
    cli.main(["predict", model_arg, *path_args])
    assert read_csv_lines(tmp_path / "quotes") == ["9,,100.0"]

    cli.main(
        ["recommend", features_arg, f"--output={tmp_path}/hits", "--crime", "2", "4"]
    )
    assert read_csv_lines(tmp_path / "hits") == read_csv_lines(f"{built}/features")[:1]
    cli.main(
        ["recommend", features_arg, f"--output={tmp_path}/none", "--crime", "3", "4"]
    )
    assert read_csv_lines(tmp_path / "none") == []


def test_staged_tables_support_parquet_column_pruning_and_tsv_export(
    spark, built, tmp_path, capsys
):
    tables = read_staged_tables(spark, f"{built}/staged")
    crime_totals(tables.crimes).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "Scan parquet" in plan
        and "ReadSchema: struct<latitude:double,longitude:double>" in plan
    )
    assert [
        len(line.split("\t")) for line in read_csv_lines(f"{built}/staged/crimes")
    ] == [9] * 5
    export_staged_tables(tables, str(tmp_path))
    for exported_df, staged_df in zip(read_staged_tables(spark, str(tmp_path)), tables):
        assert_rows(exported_df, staged_df.collect())


def test_pricing_uses_build_radius_and_rejects_mismatch(spark, raw, tmp_path, capsys):
    source_args = (f"--{source}={path}" for source, path in raw._asdict().items())
    cli.main(
        [
            "build",
            *source_args,
            f"--output={tmp_path}",
            "--km=1",
            "--no-tsv",
            "--categories",
            "Pizza",
            "Food Trucks",
        ]
    )
    model_record = {
        "model_id": 1,
        "num_features": 8,
        "weights": [0, 0, 0, 0, 0, 10, 1, 0],
        "intercept": 0,
    }
    table(spark, schemas.SAVED_MODELS, model_record).write.parquet(
        f"{tmp_path}/models.parquet"
    )
    request_args = (
        f"--{key}={value}"
        for key, value in {"latitude": 43.7, "longitude": -79.4, **ROOM_COUNTS}.items()
    )
    command = [
        "quote",
        f"--staged={tmp_path}/staged",
        f"--model={tmp_path}/models.parquet",
        *request_args,
    ]
    cli.main(command)
    assert capsys.readouterr().out == "22.0\n"
    with pytest.raises(ValueError, match="radius of 1.0 km"):
        cli.main([*command, "--km=2"])


def test_search_and_training_read_parquet_build_and_reject_format_mismatch(
    spark, built, tmp_path
):
    ResumableBuild(read_staged_tables(spark, f"{built}/staged"), str(tmp_path)).finish()
    features_arg = f"--features={tmp_path}/features"
    cli.main(
        ["recommend", features_arg, f"--output={tmp_path}/hits", "--crime", "2", "4"]
    )
    assert read_csv_lines(tmp_path / "hits") == read_csv_lines(f"{built}/features")[:1]
    cli.main(
        [
            "train",
            features_arg,
            f"--model={tmp_path}/model",
            "--kind=forest",
            "--trees=2",
            "--depth=3",
            "--bins=8",
        ]
    )
    forest = PriceModel.load(f"{tmp_path}/model").pipeline.stages[-1]
    assert (forest.getNumTrees, forest.getMaxDepth(), forest.getMaxBins()) == (2, 3, 8)
    with pytest.raises(ValueError, match="holds parquet files"):
        cli.main(
            ["recommend", features_arg, f"--output={tmp_path}/none", "--format=text"]
        )
    for reader in (read_feature_rows, read_lines):
        with pytest.raises(ValueError, match="lines"):
            reader(spark, f"{built}/staged/parquet/crimes")


def test_search_reads_text_in_single_scan(spark, built, capsys):
    read_feature_rows(spark, f"{built}/features", numbered=False).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Scan") == plan.count("FileScan text") == 1
        and "Exchange" not in plan
    )


def test_very_wide_listing_is_quarantined_but_very_wide_crime_is_kept(spark):
    listing_lines_df = make_lines_df(
        spark, make_listing_line(id=1) + "," * 25_000, make_listing_line(id=2)
    )
    assert_rows(
        get_rejected_lines({"listing_lines": listing_lines_df}).select(
            "line_id", "reason"
        ),
        [(1, "malformed")],
    )
    crime_lines = [
        make_crime_line(object_id=1) + ",x" * 25_000,
        make_crime_line(object_id=2, mci="\uffff"),
        make_crime_line(object_id=3),
    ]
    assert_rows(
        clean_crimes(make_lines_df(spark, CRIME_HEADER, *crime_lines)).select(
            "object_id"
        ),
        [(1,), (2,), (3,)],
    )


def test_quote_requires_nearby_reviews_and_businesses_but_not_crimes(spark, built):
    locations = [(43.7, -79.4), (43.6, -79.55), (43.8, -79.2), (None, None)]
    requests = [
        {"request_id": i, "latitude": lat, "longitude": lon, **ROOM_COUNTS}
        for i, (lat, lon) in enumerate(locations)
    ]
    requests.append(requests[0] | {"request_id": 4, "beds": float("inf")})
    neighborhoods = Neighborhoods(*read_staged_tables(spark, f"{built}/staged"))
    pricer = Pricer(neighborhoods, LinearWeights([1.0] * 8, 0.5, model_id=7))
    quotes_df = pricer.quote(table(spark, schemas.PRICE_REQUESTS, *requests))
    prices = [3.5 + 94 + 9 + 2 + 3 + 4.5, 3.5 + 70 + 6 + 1 + 0 + 3, None, None, None]
    assert_rows(
        quotes_df.select("request_id", "model_id", "predicted_price"),
        [(i, 7, p) for i, p in enumerate(prices)],
    )


def test_quotes_from_raw_files_are_null_without_training_rows(spark, raw, tmp_path):
    requests_df = table(
        spark,
        schemas.PRICE_REQUESTS,
        {"request_id": 1, "latitude": 43.7, "longitude": -79.4, **ROOM_COUNTS},
    )
    assert_rows(
        build_quotes_from_raw_files(spark, raw, requests_df, str(tmp_path), km=0.01),
        [(1, 0, None)],
    )


def test_interrupted_build_resumes_without_rerunning_completed_steps(
    spark, built, tmp_path, monkeypatch
):
    tables = read_staged_tables(spark, f"{built}/staged")

    def fail_during_write(*_):
        spark.range(1).write.parquet(f"{tmp_path}/features/attempt-0")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(feature_build, "feature_table", fail_during_write)
        ResumableBuild(tables, str(tmp_path)).finish()
    crime_mtimes = get_file_mtimes(tmp_path / "crimes")

    assert_rows(ResumableBuild(tables, str(tmp_path)).finish(), FEATURE_ROWS)
    assert get_file_mtimes(tmp_path / "crimes") == crime_mtimes
    completed_mtimes = get_file_mtimes(tmp_path)
    assert_rows(ResumableBuild(tables, str(tmp_path)).finish(), FEATURE_ROWS)
    assert get_file_mtimes(tmp_path) == completed_mtimes


def test_rejected_lines_are_quarantined_with_reason(spark, raw, tmp_path):
    paths = dict(zip(["listing_lines", "business_lines", "crime_lines"], raw))
    rejected_df = deliveries.quarantine(spark, paths, str(tmp_path)).orderBy(
        "source", "line_id"
    )
    assert [row.reason for row in rejected_df.collect()] == [
        *("other_region", "other_category", "malformed"),
        *("header", "header", "incomplete", "malformed"),
        *("header", "malformed", "unpriced", "header", "malformed", "bad_id"),
    ]
    counts_df = spark.read.parquet(f"{tmp_path}/counts").select(
        "file_name", "kept", "rejected"
    )
    assert_rows(
        counts_df,
        [
            ("first.csv", 3, 3),
            ("second.csv", 2, 3),
            ("all.json", 4, 3),
            ("all.csv", 5, 4),
        ],
    )


def test_cli_validates_and_merges_delivery(spark, raw, tmp_path, capsys):
    cli.main(
        [
            "quarantine",
            "listing_lines",
            f"--delivery={raw.listings}",
            f"--output={tmp_path}/rejected",
        ]
    )
    assert "unpriced" in capsys.readouterr().out
    cli.main(
        [
            "merge",
            "listings",
            f"--delivery={raw.listings}",
            f"--table={tmp_path}/listings",
        ]
    )
    assert "inserted" in capsys.readouterr().out
    stored_df = (
        deliveries.listings_table(spark, f"{tmp_path}/listings")
        .read()
        .select("id", "price")
    )
    assert_rows(
        stored_df, [(1, "$100.00"), (2, "$1,200.00"), (3, "$80.00"), (4, "$60.00")]
    )


def test_cli_runs_named_query(spark, tiny_data_dir, tmp_path):
    cli.main(
        [
            "query",
            "profile_features",
            f"--data={tiny_data_dir}",
            f"--output={tmp_path}/profile",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/profile").count() == 9


def test_review_rate_defaults_to_zero_only_when_empty(spark):
    rates = ["", '""', "NaN", "1.5\r"]
    cleaned_df = clean_listings(
        make_lines_df(
            spark, *(make_listing_line(reviews_per_month=rate) for rate in rates)
        )
    )
    assert_rows(
        cleaned_df.select("line_id", "reviews_per_month"),
        [(1, 0.0), (2, 0.0), (3, None), (4, 1.5)],
    )


def test_multiline_records_are_reassembled_per_file(spark, too_big_to_broadcast):
    first, blank, middle, last = make_listing_line(
        id=1, street='"Upper\n\nfloor, left\nbell ""B"""'
    ).split("\n")
    head, tail = make_listing_line(id=2, street='"Two\nlines"').split("\n")
    lines = [
        ("a", make_listing_line(id=9, street='"cut off')),
        ("a", first + "\r"),
        ("b", head),
        ("a", blank),
        ("a", middle),
        ("b", tail),
        ("a", last),
        ("a", head),
        ("a", make_listing_line(id=8, street='"whole"')),
        ("a", tail),
        ("b", head),
        ("c", tail),
    ]
    records = [
        {"line_id": 10 * i, "file_name": name, "line": line}
        for i, (name, line) in enumerate(lines)
    ]
    recovered_df = recover_listings(table(spark, schemas.LINES, *records))
    expected = [(10, 4, 1, 'Upper\n\nfloor, left\nbell "B"'), (20, 2, 2, "Two\nlines")]
    assert_rows(recovered_df.select("line_id", "line_count", "id", "street"), expected)


def test_business_merge_uses_last_record_and_is_idempotent(spark, tmp_path):
    target_table = deliveries.businesses_table(spark, str(tmp_path))
    defaults = json.loads(business(city="TNT"))
    target_table.create(
        table(
            spark,
            schemas.BUSINESSES,
            *(defaults | {"business_id": key} for key in (1, 2, 3, 4)),
        )
    )
    delivery_df = make_lines_df(
        spark,
        business(business_id=1, name=""),
        business(business_id=2, city="Ottawa"),
        business(business_id=2, stars=5),
        business(business_id=3),
        business(business_id=3, categories="Barbers"),
        business(business_id="4", stars=1),
        business(business_id=5),
    )
    merged_df = deliveries.merge_businesses(target_table, delivery_df)
    expected = [
        (1, None, "unchanged"),
        (2, 5.0, "updated"),
        (4, None, "not_delivered"),
        (5, None, "inserted"),
    ]
    assert_rows(merged_df.select("business_id", "stars", "change_type"), expected)

    deliveries.merge_businesses(target_table, delivery_df)
    assert_rows(target_table.read(), merged_df.drop("change_type").collect())


def test_crime_counts_reflect_corrections_and_recover_from_failed_commit(
    spark, tmp_path, monkeypatch
):
    store = CrimeStore(spark, str(tmp_path))
    listings = [
        {"id": 1, "latitude": 43.7, "longitude": -79.4},
        {"id": 2, "latitude": 44, "longitude": -79.4},
        {"id": 3},
    ]
    crimes = [crime(object_id=key) for key in (1, 1, 2, 3)] + [
        crime(object_id=4, latitude=403.7)
    ]
    store.create(
        table(spark, schemas.LISTINGS, *listings), table(spark, schemas.CRIMES, *crimes)
    )
    new_latitudes = {1: 43.701, 2: 44, 3: "unknown", 4: 43.7, 5: 44}
    delivery_df = make_lines_df(
        spark,
        CRIME_HEADER,
        *(
            make_crime_line(object_id=key, latitude=lat)
            for key, lat in new_latitudes.items()
        ),
    )
    assert_rows(
        store.apply(delivery_df), [(1, 3, 1, 2, 2), (2, 0, 2, 0, 2), (3, 0, 0, 0, 0)]
    )

    mtimes_before = get_file_mtimes(tmp_path)
    assert_rows(
        store.apply(delivery_df), [(1, 2, 0, 0, 2), (2, 2, 0, 0, 2), (3, 0, 0, 0, 0)]
    )
    assert get_file_mtimes(tmp_path) == mtimes_before

    def fail_commit(*_):
        raise InterruptedError

    next_delivery_df = make_lines_df(spark, CRIME_HEADER, make_crime_line(object_id=6))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store.counts, "commit", fail_commit)
        store.apply(next_delivery_df)
    assert_rows(
        store.apply(next_delivery_df).select("id", "crimes_after"),
        [(1, 3), (2, 2), (3, 0)],
    )
