"""SQL expressions for coordinates and distances on a spherical Earth."""

from nearstay.functions.numbers import double

EARTH_RADIUS_KM = 6371.0

# Neighborhood radius around a home (inclusive).
NEIGHBORHOOD_KM = 2.0


def is_valid_point(latitude: str = "latitude", longitude: str = "longitude") -> str:
    """Check that the coordinates, in degrees, are within range. False for null and NaN."""
    return f"""({latitude} IS NOT NULL AND {latitude} >= -90 AND {latitude} <= 90
        AND {longitude} IS NOT NULL AND {longitude} >= -180 AND {longitude} <= 180)"""


def haversine_km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Compute the great-circle distance between valid points given in degrees. Null for null or non-finite input."""
    lat_term, lon_term = (
        f"pow(sin(radians({a} - {b}) * .5D), 2D)"
        for a, b in ((lat1, lat2), (lon1, lon2))
    )
    half_chord = (
        f"sqrt({lat_term} + cos(radians({lat1})) * cos(radians({lat2})) * {lon_term})"
    )
    # For antipodal points, floating-point error can push the half chord slightly above 1.
    return f"({double(2 * EARTH_RADIUS_KM)} * nanvl(asin(nanvl({half_chord}, null)), pi() * .5D))"


def chord_km(arc: str) -> str:
    """Convert a great-circle distance of `arc` km to the chord length in km."""
    diameter = double(2 * EARTH_RADIUS_KM)
    return f"({diameter} * sin(least({arc} / {diameter}, pi() / 2)))"


def arc_km(chord: str) -> str:
    """Invert `chord_km`. Below 3 km, a two-term Taylor series is equally accurate and much faster."""
    diameter = double(2 * EARTH_RADIUS_KM)
    series = (
        f"{chord} * (1D + {chord} * {chord} * {double(1 / (24 * EARTH_RADIUS_KM**2))})"
    )
    return f"if({chord} < 3D, {series}, {diameter} * asin(least({chord} / {diameter}, 1D)))"


def map_tile_x(longitude: str, zoom: str) -> str:
    """Compute the Web Mercator tile column. Longitude 180 maps to the last column."""
    tiles_per_axis = f"pow(2, {zoom})"
    return f"int(least(floor({tiles_per_axis} * ({longitude} + 180) / 360), {tiles_per_axis} - 1))"


def map_tile_y(latitude: str, zoom: str) -> str:
    """Compute the Web Mercator tile row, indexed from the north."""
    return (
        f"int(floor(pow(2, {zoom}) * (1 - asinh(tan(radians({latitude}))) / pi()) / 2))"
    )
