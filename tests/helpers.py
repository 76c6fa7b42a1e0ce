"""Helpers for building small test inputs and comparing results."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from nearstay import schemas
from nearstay.session import create_local_df
from nearstay.sources.tables import TABLE_SCHEMAS, table_path


def table(spark, schema, *records):
    """Create a DataFrame from dictionaries. Columns missing from a record are null."""
    return create_local_df(
        spark,
        [[record.get(name) for name in schema.names] for record in records],
        schema,
    )


def make_line_records(*lines, file_name="delivery"):
    """Build records for a raw lines table, with line IDs starting at 1."""
    return [
        {"line_id": line_id, "file_name": file_name, "line": line}
        for line_id, line in enumerate(lines, 1)
    ]


def make_lines_df(spark, *lines):
    return table(spark, schemas.LINES, *make_line_records(*lines))


def make_listing_line(**fields):
    """Build a raw listing CSV line. Field values are written verbatim, without quoting."""
    fields = {"id": 1, "price": "$80.00", "latitude": 43.7, "longitude": -79.4} | fields
    return ",".join(str(fields.get(name, "")) for name in schemas.RAW_LISTINGS.names)


def crime(**fields):
    """Build a complete crime record, overriding the defaults with the given fields."""
    return {
        "premise_type": "Street",
        "offence": "Theft",
        "occurrence_year": 2016,
        "occurrence_month": "May",
        "mci": "Major Theft",
        "division": "D1",
        "latitude": 43.7,
        "longitude": -79.4,
        "object_id": 1,
    } | fields


def make_crime_line(**fields):
    """Build a raw crime CSV line. Field values are written verbatim, without quoting."""
    return ",".join(
        str(crime(**fields).get(name, "")) for name in schemas.RAW_CRIMES.names
    )


CRIME_HEADER = ",".join(schemas.RAW_CRIMES.names)
LISTING_HEADER = ",".join(schemas.RAW_LISTINGS.names)


def write_data_dir(data_dir, **tables):
    """Write the given records as Parquet tables and return the directory. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            table_path(data_dir, name),
        )
    return str(data_dir)


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def get_file_mtimes(directory):
    """Return the modification time of every file under a directory, keyed by path."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _values_match(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        return (
            math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
            or math.isnan(a)
            and math.isnan(b)
        )
    return a == b


def assert_rows(result_df, expected, tolerance=1e-9):
    """Assert that the DataFrame contains exactly the expected rows, in any order and within a float tolerance."""
    actual = sorted(map(tuple, result_df.collect()), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df, sql, data_dir):
    expected = connect_duckdb(data_dir).sql(sql)
    assert result_df.columns == expected.columns
    assert_rows(result_df, expected.fetchall())


def pairwise_distances(a, b):
    """Compute pairwise great-circle distances in km between two arrays of (latitude, longitude)."""
    a = np.asarray(a, float)[:, None]
    b = np.asarray(b, float)[None]
    hav_lat, hav_lon = np.moveaxis(np.sin(np.radians(a - b) / 2) ** 2, -1, 0)
    h = np.clip(
        hav_lat
        + np.cos(np.radians(a[..., 0])) * np.cos(np.radians(b[..., 0])) * hav_lon,
        0,
        1,
    )
    return 2 * 6371 * np.arctan2(np.sqrt(h), np.sqrt(1 - h))


def make_edge_case_points(seed, per_place=25):
    """Generate points in a dense downtown, on the antimeridian, at both poles and at (0, 0), with some duplicates."""
    rng = np.random.default_rng(seed)
    cluster_specs = [
        (43.7, -79.4, 0.02),
        (43.7, -79.4, 0.01),
        (43.7, -79.4, 0.005),
        (-40, 180, 0.02),
        (0, 0, 0.02),
    ]
    clusters = [
        rng.normal((lat, lon), stddev, (per_place, 2))
        for lat, lon, stddev in cluster_specs
    ]
    clusters.append(rng.normal((43.71, -79.41), 0.0004, (3 * per_place, 2)))
    for pole in (90, -90):
        latitudes = pole - np.sign(pole) * rng.uniform(0, 0.03, per_place)
        clusters.append(np.column_stack([latitudes, rng.uniform(-180, 180, per_place)]))
    clusters.append(rng.uniform((-90, -180), (90, 180), (5, 2)))
    points = np.concatenate(clusters)
    points[:, 1] = (points[:, 1] + 180) % 360 - 180
    return np.concatenate(
        [
            points,
            points[:3],
            points[:3],
            [(90, 0), (-90, 45), (0, 0), (-40, 180), (-40, -180)],
        ]
    )


INVALID_POINTS = [
    (None, -79.4),
    (43.7, None),
    (math.nan, -79.4),
    (43.7, math.inf),
    (403.7, -79.4),
    (43.7, 280.6),
]


def make_points_df(spark, points, key_col):
    """Create a DataFrame of the points keyed by index, followed by invalid points with negative keys."""
    rows = [(i, *map(float, point)) for i, point in enumerate(points)]
    rows += [(-i, *point) for i, point in enumerate(INVALID_POINTS, 1)]
    return create_local_df(
        spark, rows, f"{key_col} long, latitude double, longitude double"
    )
