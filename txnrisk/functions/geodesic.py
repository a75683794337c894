"""Geodesic distance on the WGS-84 ellipsoid, using native Spark expressions.

The geodesic is solved on the auxiliary sphere. For most pairs, two fixed-point iterations on the
longitude suffice (Vincenty, 1975). That iteration converges poorly for near-antipodal points, so
those use bisection on the initial azimuth, in which the end longitude is monotonic (Karney, 2013).
Both methods leave a small longitude residual; correcting for it with Clairaut's relation brings
the error below a millimetre.

In the formulas, ``_sin1`` to ``_cos2`` are the sines and cosines of the reduced latitudes and
``_lon`` is the longitude difference. A path on the sphere has longitude difference ``_omega`` and
arc length ``_arc``, and ``_sin_az`` is the sine of its azimuth at the equator.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least, radians, signum

# The WGS-84 ellipsoid.
EQUATOR_RADIUS_KM = 6378.137
FLATTENING = 1 / 298.257223563
POLE_RADIUS_KM = EQUATOR_RADIUS_KM * (1 - FLATTENING)

NEAR_ANTIPODAL_COSINE = -0.96
BISECTION_STEPS = 42

LatLon = tuple[Column, Column]


def is_valid_coordinate(point: LatLon) -> Column:
    """Check that latitude and longitude are in range; null if one is null and the other valid."""
    latitude, longitude = point
    return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)


def with_distance_km(
    df: DataFrame, output_col: str, start: LatLon, end: LatLon
) -> DataFrame:
    """Add the distance in km between two points given in degrees, or null if either is invalid."""
    (lat_a, lon_a), (lat_b, lon_b) = start, end
    lon_diff = F.abs(lon_a - lon_b)
    # Normalize by symmetry so that point 1 is nearer a pole and in the northern hemisphere.
    normalized_df = df.withColumns(
        {
            "_valid": is_valid_coordinate(start) & is_valid_coordinate(end),
            "_lat1": greatest(F.abs(lat_a), F.abs(lat_b)),
            "_lat2": least(F.abs(lat_a), F.abs(lat_b)) * signum(lat_a) * signum(lat_b),
            "_lon": radians(least(lon_diff, 360 - lon_diff)),
        }
    )
    # Aliased steps are evaluated once each; a single inlined expression would grow exponentially.
    solved_df = normalized_df.selectExpr(
        "*",
        *_reduced_latitude(1),
        *_reduced_latitude(2),
        *_great_circle_from_longitude("_lon", step=1),
        *_great_circle_from_longitude(
            f"_lon + {_approx_longitude_correction('_sin_az1', '_arc1')}", step=2
        ),
        *_great_circle_from_longitude(
            f"_lon + {_approx_longitude_correction('_sin_az2', '_arc2')}", step=3
        ),
        f"{_bisect_azimuth()} AS _azimuth",
        *[
            f"if(_azimuth IS NULL, {col_name}3, {formula}) AS {col_name}"
            for col_name, formula in _great_circle_from_azimuth("_azimuth").items()
        ],
        *_geodesic_length(),
    )
    # The explode blocks predicate pushdown. Without it, a filter on the distance would be pushed
    # through the intermediate projections and inline them all.
    distance = expr("explode(array(if(_valid, _km, NULL)))")
    return solved_df.select(*df.columns, distance.alias(output_col))


def _reduced_latitude(index: int) -> list[str]:
    tangent = f"({1 - FLATTENING!r}D * tan(radians(_lat{index})))"
    secant = f"sqrt(1 + pow({tangent}, 2))"
    return [f"{tangent} / {secant} AS _sin{index}", f"1 / {secant} AS _cos{index}"]


def _approx_longitude_correction(sin_az: str, arc: str) -> str:
    """Build SQL approximating a path's spherical minus ellipsoidal longitude difference."""
    rate = f"{FLATTENING!r}D * (1 - {FLATTENING / 4!r}D * (1 - pow({sin_az}, 2)))"
    return f"{rate} * {sin_az} * {arc}"


def _great_circle_from_longitude(omega: str, step: int) -> list[str]:
    """Build SQL for the great circle between the latitudes with longitude difference ``omega``."""
    east, along = f"_east{step}", f"_along{step}"
    sin_arc = f"sqrt(pow({east}, 2) + pow(_cos1 * _sin2 - _sin1 * {along}, 2))"
    return [
        f"{omega} AS _omega{step}",
        f"_cos2 * sin({omega}) AS {east}",
        f"_cos2 * cos({omega}) AS {along}",
        f"atan2({sin_arc}, _sin1 * _sin2 + _cos1 * {along}) AS _arc{step}",
        f"_cos1 * {east} / greatest({sin_arc}, 1e-300) AS _sin_az{step}",
    ]


def _great_circle_from_azimuth(azimuth: str) -> dict[str, str]:
    """Build SQL for the great circle from point 1 to its southbound crossing of latitude 2."""
    sin_az = f"(sin({azimuth}) * _cos1)"
    x1 = f"cos({azimuth}) * _cos1"
    x2 = f"sqrt(pow({x1}, 2) + abs((_sin1 - _sin2) * (_sin1 + _sin2)))"
    return {
        "_sin_az": sin_az,
        "_arc": f"(atan2(_sin1, {x1}) - atan2(_sin2, {x2}))",
        "_omega": f"(atan2({sin_az} * _sin1, {x1}) - atan2({sin_az} * _sin2, {x2}))",
    }


def _bisect_azimuth() -> str:
    """Build SQL for the azimuth that reaches the target longitude; null unless near-antipodal."""
    path = _great_circle_from_azimuth("guess")
    end_lon = f"{path['_omega']} - {_approx_longitude_correction(path['_sin_az'], path['_arc'])}"
    return f"""
        CASE WHEN _valid AND _sin1 * _sin2 + _cos1 * _cos2 * cos(_lon) < {NEAR_ANTIPODAL_COSINE}D
        THEN aggregate(
            sequence(2, {BISECTION_STEPS + 1}), pi() / 2,
            (guess, halving) -> guess + if({end_lon} < _lon, pi(), -pi()) / pow(2, halving))
        END"""


def _geodesic_length() -> list[str]:
    """Build SQL for Vincenty's length and longitude series, plus the residual correction."""
    flattening = f"{FLATTENING!r}D"
    return [
        "sin(_arc) AS _sin_arc",
        "cos(_arc) AS _cos_arc",
        "1 - _sin_az * _sin_az AS _cos2_az",
        "_cos_arc - 2 * _sin1 * _sin2 / greatest(_cos2_az, 1e-15) AS _cos_mid",
        "2 * _cos_mid * _cos_mid - 1 AS _cos_2mid",
        f"_cos2_az * {(EQUATOR_RADIUS_KM / POLE_RADIUS_KM) ** 2 - 1!r}D AS _u2",
        "1 + _u2 / 16384 * (4096 + _u2 * (-768 + _u2 * (320 - 175 * _u2))) AS _a",
        "_u2 / 1024 * (256 + _u2 * (-128 + _u2 * (74 - 47 * _u2))) AS _b",
        f"{flattening} / 16 * _cos2_az * (4 + {flattening} * (4 - 3 * _cos2_az)) AS _c",
        f"""{POLE_RADIUS_KM!r}D * _a * (_arc - _b * _sin_arc * (_cos_mid + _b / 4 * (
                _cos_arc * _cos_2mid
                - _b / 6 * _cos_mid * (4 * _sin_arc * _sin_arc - 3) * (2 * _cos_2mid - 1))))
            AS _length""",
        f"""_omega - (1 - _c) * {flattening} * _sin_az * (
                _arc + _c * _sin_arc * (_cos_mid + _c * _cos_arc * _cos_2mid))
            AS _reached""",
        f"_length + {EQUATOR_RADIUS_KM!r}D * _sin_az * (_lon - _reached) AS _km",
    ]
