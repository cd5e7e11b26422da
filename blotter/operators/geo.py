"""Geospatial operators: nearest-site join and UTM projection."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from blotter.cluster import broadcast_if_small
from blotter.columns import GEO_COORDINATES, PLANAR_COORDINATES
from blotter.functions.numeric import all_finite, fill_nulls_with_zero
from blotter.functions.sql_text import double, quoted
from blotter.kernels.kdtree import NeighbourQuery
from blotter.operators.neighbours import NEIGHBOURS_COL, with_neighbours

UTM_COLUMNS = ("easting", "northing")

# Up to this many sites are inlined in the query plan as literals, which keeps the join in the JVM.
_INLINE_SITES = 48

# WGS84 ellipsoid and UTM grid parameters.
_SEMI_MAJOR_AXIS = 6378137.0
_FLATTENING = 1 / 298.257223563
_CENTRAL_SCALE = 0.9996
_FALSE_EASTING = 500000.0
_MAX_LATITUDE = 84
_MAX_DEGREES_OFF_MERIDIAN = 30


def join_nearest_site(
    df: DataFrame,
    sites_df: DataFrame,
    take: Mapping[str, str],
    distance: str,
    coordinates: Sequence[str] = PLANAR_COORDINATES,
    keep_ties: bool = True,
) -> DataFrame:
    """Left-join each row to its nearest site at any distance, measured in the coordinates' unit.

    `take` maps site columns to output names; the first is the site key. With `keep_ties`, each
    equidistant site produces a row; otherwise the smallest key breaks the tie. Sites without valid
    coordinates are ignored. A row without valid coordinates or a match appears once, with nulls.
    """
    sites_df = sites_df.select(*take, *coordinates)
    first_sites = sites_df.withColumn("usable", all_finite(coordinates)).take(
        _INLINE_SITES + 1
    )
    if len(first_sites) <= _INLINE_SITES:
        valid_sites = sorted(
            (site for site in first_sites if site.usable), key=lambda site: site[0]
        )
        joined_df = _join_nearest_brute_force(
            df, valid_sites, sites_df.select(*take).schema, coordinates, keep_ties
        )
    else:
        joined_df = _join_nearest_by_knn(
            df, sites_df, list(take), coordinates, keep_ties
        )
    # If the squared distance overflows, use the distance to the origin, equivalent at that scale.
    origin_distance_sql = reduce("hypot({}, {})".format, map(quoted, coordinates), "0")
    return joined_df.selectExpr(
        *map(quoted, df.columns),
        f"if(_site.squared = double('inf'), {origin_distance_sql}, sqrt(_site.squared))"
        f" AS {quoted(distance)}",
        *[
            f"_site.{quoted(source)} AS {quoted(target)}"
            for source, target in take.items()
        ],
    )


def project_utm(
    df: DataFrame, zone: int = 16, lat_lon_columns: Sequence[str] = GEO_COORDINATES
) -> DataFrame:
    """Add `easting` and `northing` in metres for the given northern-hemisphere UTM zone.

    Points south of the equator, north of 84 degrees or over 30 degrees from the central meridian
    get nulls. Within those limits the fourth-order Krueger series is accurate to 0.01 mm (Karney,
    "Transverse Mercator with an accuracy of a few nanometers", 2011).
    """
    n = _FLATTENING / (2 - _FLATTENING)
    eccentricity = double(2 * math.sqrt(n) / (1 + n))
    radius = double(
        _CENTRAL_SCALE * _SEMI_MAJOR_AXIS / (1 + n) * (1 + n**2 / 4 + n**4 / 64)
    )
    coefficients = {
        2: n / 2 - 2 * n**2 / 3 + 5 * n**3 / 16 + 41 * n**4 / 180,
        4: 13 * n**2 / 48 - 3 * n**3 / 5 + 557 * n**4 / 1440,
        6: 61 * n**3 / 240 - 103 * n**4 / 140,
        8: 49561 * n**4 / 161280,
    }
    terms = [(j, double(alpha)) for j, alpha in coefficients.items()]
    easting_series = " + ".join(
        f"{alpha} * cos({j} * _xi) * sinh({j} * _eta)" for j, alpha in terms
    )
    northing_series = " + ".join(
        f"{alpha} * sin({j} * _xi) * cosh({j} * _eta)" for j, alpha in terms
    )

    latitude, longitude = map(quoted, lat_lon_columns)
    meridian = 6 * zone - 183
    in_bounds = (
        f"{latitude} BETWEEN 0 AND {_MAX_LATITUDE} AND {longitude} BETWEEN"
        f" {meridian - _MAX_DEGREES_OFF_MERIDIAN} AND {meridian + _MAX_DEGREES_OFF_MERIDIAN}"
    )
    return df.selectExpr(
        "*",
        f"if({in_bounds}, sin(radians({latitude})), NULL) AS _sine",
        f"radians({longitude} - ({meridian})) AS _offset",
        f"sinh(atanh(_sine) - {eccentricity} * atanh({eccentricity} * _sine)) AS _tangent",
        "atan2(_tangent, cos(_offset)) AS _xi",
        "atanh(sin(_offset) / sqrt(1 + _tangent * _tangent)) AS _eta",
        f"{double(_FALSE_EASTING)} + {radius} * (_eta + {easting_series}) AS easting",
        f"{radius} * (_xi + {northing_series}) AS northing",
    ).drop("_sine", "_offset", "_tangent", "_xi", "_eta")


def _join_nearest_by_knn(
    df: DataFrame,
    sites_df: DataFrame,
    taken: Sequence[str],
    coordinates: Sequence[str],
    keep_ties: bool,
) -> DataFrame:
    """Add `_site` using a nearest-neighbour search, treating co-located sites as one point."""
    if not keep_ties:
        neighbours_df = with_neighbours(
            df, sites_df, coordinates, taken, NeighbourQuery(1)
        )
        return neighbours_df.withColumn("_site", F.explode_outer(NEIGHBOURS_COL))
    locations_df = sites_df.groupBy(*coordinates).agg(F.min(taken[0]).alias(taken[0]))
    locations_df = locations_df.withColumn("spot", F.array(*coordinates))
    neighbours_df = with_neighbours(
        df, locations_df, coordinates, [taken[0], "spot"], NeighbourQuery(1, True)
    )
    site_lookup_df = sites_df.select(
        F.array(*coordinates).alias("_spot"), F.struct(*taken).alias("_there")
    )
    return (
        neighbours_df.withColumn("_near", F.explode_outer(NEIGHBOURS_COL))
        .join(broadcast_if_small(site_lookup_df), F.expr("_near.spot = _spot"), "left")
        .withColumn("_site", F.struct("_near.squared", "_there.*"))
    )


def _join_nearest_brute_force(
    df: DataFrame,
    sites: Sequence[Row],
    taken: StructType,
    coordinates: Sequence[str],
    keep_ties: bool,
) -> DataFrame:
    """Add `_site` by comparing each row with every inlined site, using codegen and no shuffle."""
    filled_coordinates = fill_nulls_with_zero(coordinates)
    axes = list(zip(map(quoted, filled_coordinates), coordinates, strict=True))
    squared_distances = {
        f"_square{i}": F.expr(
            " + ".join(
                f"pow({row_coordinate} - {double(site[axis])}, 2)"
                for row_coordinate, axis in axes
            )
        )
        for i, site in enumerate(sites)
    }
    # Use scalar columns and a bitmask of the nearest sites, as an array would box every distance.
    min_squared_distance = F.expr(
        f"least({', '.join([*squared_distances, 'double(NULL)', 'NULL'])})"
    )
    bitmask_terms = [
        f"if({name} = _smallest, {1 << i}L, 0L)"
        for i, name in enumerate(squared_distances)
    ]
    has_valid_coordinates = all_finite(coordinates)
    distances_df = (
        df.withColumns(filled_coordinates)
        .withColumns(squared_distances)
        .withColumn("_smallest", min_squared_distance)
        .withColumn("_least", F.when(has_valid_coordinates, F.col("_smallest")))
        .withColumn(
            "_nearest",
            F.when(
                has_valid_coordinates,
                F.expr(" | ".join(bitmask_terms) or "bigint(NULL)"),
            ),
        )
    )
    nearest_index_sql = "bit_count(_nearest ^ (_nearest - 1)) - 1"
    if keep_ties:
        tied_indices_sql = (
            f"filter(sequence(0, {len(sites) - 1}), at -> getbit(_nearest, at) = 1)"
        )
        nearest_index_sql = f"explode_outer(if(bit_count(_nearest) > 1, {tied_indices_sql}, array({nearest_index_sql})))"
    nearest_df = distances_df.selectExpr("*", f"{nearest_index_sql} AS _at")
    site_columns = [
        F.get(
            F.lit([site[field.name] for site in sites]).cast(ArrayType(field.dataType)),
            "_at",
        ).alias(field.name)
        for field in taken
    ]
    return nearest_df.withColumn(
        "_site", F.struct(F.col("_least").alias("squared"), *site_columns)
    )
