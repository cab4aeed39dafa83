"""Exact nearest-neighbour join of requests to the closest location that has a fresh candidate.

Locations are converted to 3D Cartesian coordinates and indexed in a grid of cubic cells, so the poles and the date line
need no special handling. Every point within half a cell of a request lies in the eight surrounding cells. Requests with
no match in that radius are retried on a coarser grid. Requests are joined to distinct locations rather than individual
candidates, so a frequently queried location does not inflate the join.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    asin,
    coalesce,
    col,
    cos,
    explode,
    floor,
    last,
    least,
    lit,
    min_by,
    radians,
    row_number,
    sin,
    sqrt,
    struct,
    unix_micros,
    unix_seconds,
    when,
    xxhash64,
)

from sensorgrid.functions.values import floor_div
from sensorgrid.operators.align import union_by_name
from sensorgrid.operators.lookup import disable_broadcast
from sensorgrid.runtime import materialize

EARTH_RADIUS_KM = 6371.0
SEARCH_RADII_KM = (2.0, 32.0, 512.0)

_GLOBAL_SEARCH_RADIUS_KM = 4 * EARTH_RADIUS_KM
_DISTANCE_TOLERANCE_KM = 1e-9
_LOCATION_KEYS = ["_latitude", "_longitude", "_era"]


def has_valid_coordinates() -> Column:
    """Return whether ``latitude`` and ``longitude`` are non-null and within range."""
    return coalesce(
        col("latitude").between(-90, 90) & col("longitude").between(-180, 180),
        lit(False),
    )


def haversine_km(
    latitude: str, longitude: str, other_latitude: str, other_longitude: str
) -> Column:
    """Return the haversine distance in kilometres, which is exactly 0 for equal coordinates."""

    def haversine(from_angle: str, to_angle: str) -> Column:
        return sin(radians(col(to_angle) - col(from_angle)) / 2) ** 2

    cos_product = cos(radians(latitude)) * cos(radians(other_latitude))
    hav_angle = haversine(latitude, other_latitude) + cos_product * haversine(
        longitude, other_longitude
    )
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(hav_angle, lit(1.0))))


def match_nearest_fresh_candidate(
    requests: DataFrame,
    candidates: DataFrame,
    max_age_seconds: int,
    radii_km: Sequence[float] = SEARCH_RADII_KM,
) -> DataFrame:
    """Return the ``offer_id`` and ``distance_km`` of the nearest fresh candidate per ``request_id``, at any distance.

    Both inputs have a unique id, ``latitude``, ``longitude`` and a timestamp ``at``. A candidate is fresh from its
    timestamp until `max_age_seconds` later, inclusive. A request never matches the candidate identified by its
    ``own_id``. Distance ties are broken by latest timestamp, then by highest id. Rows with invalid coordinates are
    ignored. `radii_km` must be ascending and only affects performance.
    """
    if max_age_seconds < 1:
        raise ValueError("Offers must stay fresh for at least a second")
    # Time bins are as wide as the maximum age, so a request only needs to search its own bin and the previous one.
    max_age_micros = max_age_seconds * 10**6
    at_micros = unix_micros("at")
    time_bin = floor_div(unix_seconds("at"), max_age_seconds)
    coordinates = (col(name).alias(f"_{name}") for name in ("latitude", "longitude"))
    candidates = materialize(
        candidates.filter(has_valid_coordinates()).select(
            *coordinates, time_bin.alias("_era"), at_micros.alias("_at"), "offer_id"
        )
    )
    locations = candidates.withColumn(
        "_rank",
        row_number().over(
            Window.partitionBy(*_LOCATION_KEYS).orderBy("_at", "offer_id")
        ),
    )
    locations = materialize(
        locations.groupBy(*_LOCATION_KEYS).agg(
            min_by("offer_id", "_rank").alias("_first_id"),
            F.min("_at").alias("_first_at"),
            F.min(when(col("_rank") > 1, col("_at"))).alias("_second_at"),
            F.max("_at").alias("_last_at"),
        )
    )
    fresh_from = when(col("_first_id") == col("own_id"), col("_second_at")).otherwise(
        col("_first_at")
    )
    is_fresh = col("_at").between(fresh_from, col("_last_at") + max_age_micros)

    unmatched = requests.filter(has_valid_coordinates() & at_micros.isNotNull()).select(
        "request_id",
        "own_id",
        "latitude",
        "longitude",
        at_micros.alias("_at"),
        explode(array(time_bin - 1, time_bin)).alias("_era"),
    )
    matches = []
    for radius in (*radii_km, _GLOBAL_SEARCH_RADIUS_KM):
        matches.append(
            materialize(_find_nearest_locations(unmatched, locations, is_fresh, radius))
        )
        unmatched = materialize(unmatched.join(matches[-1], "request_id", "left_anti"))
        if unmatched.isEmpty():
            break
    return _join_latest_candidates(union_by_name(matches), candidates)


def _find_nearest_locations(
    requests: DataFrame, locations: DataFrame, is_fresh: Column, radius_km: float
) -> DataFrame:
    """Return each request's nearest fresh locations within the radius, including ties."""
    # The margin prevents rounding errors from excluding a location exactly at the radius.
    cell_size_km = 2.001 * radius_km
    indexed_locations = locations.withColumn(
        "_cube",
        xxhash64(
            *map(floor, _to_grid_coordinates("_latitude", "_longitude", cell_size_km))
        ),
    )
    corner_cell = array(
        *(
            floor(coord - 0.5)
            for coord in _to_grid_coordinates("latitude", "longitude", cell_size_km)
        )
    )
    neighbour_cells = (
        xxhash64(
            *(col("_corner")[axis] + offset for axis, offset in enumerate(offsets))
        )
        for offsets in product((0, 1), repeat=3)
    )
    distance = col("distance_km")
    min_distance = col("_least")
    return (
        requests.withColumn("_corner", corner_cell)
        .withColumn("_cube", explode(array(*neighbour_cells)))
        .join(disable_broadcast(indexed_locations), ["_era", "_cube"])
        .filter(is_fresh)
        .withColumn(
            "distance_km",
            haversine_km("latitude", "longitude", "_latitude", "_longitude"),
        )
        .filter(distance <= radius_km + _DISTANCE_TOLERANCE_KM)
        .withColumn("_least", F.min(distance).over(Window.partitionBy("request_id")))
        .filter(
            (min_distance <= radius_km)
            & (distance < min_distance + _DISTANCE_TOLERANCE_KM)
        )
        .select("request_id", "own_id", "_at", *_LOCATION_KEYS, "distance_km")
    )


def _to_grid_coordinates(
    latitude: str, longitude: str, cell_size_km: float
) -> list[Column]:
    """Convert latitude and longitude to Earth-centred Cartesian coordinates, in units of grid cells."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    unit_vector = (
        cos(lat_rad) * cos(lon_rad),
        cos(lat_rad) * sin(lon_rad),
        sin(lat_rad),
    )
    return [component * (EARTH_RADIUS_KM / cell_size_km) for component in unit_vector]


def _join_latest_candidates(
    location_matches: DataFrame, candidates: DataFrame
) -> DataFrame:
    """As-of join each request to the latest candidate at its matched locations, excluding its ``own_id``."""
    location_window = Window.partitionBy(*_LOCATION_KEYS).orderBy(
        "_at", asc_nulls_last("offer_id")
    )
    preceding_rows = location_window.rowsBetween(Window.unboundedPreceding, -1)
    is_candidate = col("offer_id").isNotNull()
    latest_candidate = when(
        col("_last.offer_id") == col("own_id"), col("_before_last")
    ).otherwise(col("_last"))
    return (
        union_by_name([location_matches, candidates])
        .withColumn(
            "_last",
            last(when(is_candidate, struct("_at", "offer_id")), ignorenulls=True).over(
                preceding_rows
            ),
        )
        .withColumn(
            "_before_last",
            last(when(is_candidate, col("_last")), ignorenulls=True).over(
                preceding_rows
            ),
        )
        .filter(~is_candidate & latest_candidate.isNotNull())
        .groupBy("request_id")
        .agg(
            F.max(struct(latest_candidate.alias("offer"), "distance_km")).alias("best")
        )
        .select("request_id", "best.offer.offer_id", "best.distance_km")
    )
