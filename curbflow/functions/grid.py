"""Spatial grid indexing.

Cell sizes are in microdegrees. Positions are first rounded to whole microdegrees, so a position
on a boundary falls in the higher-indexed cell regardless of floating-point error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit

CELL_SIZE = 5_000

# Beyond this magnitude, a double cannot represent whole microdegrees exactly.
MAX_ABS_DEGREES = 9e9

# Adding the largest double below 0.5 and truncating rounds half away from zero. This matches
# `round` but avoids converting every value to a decimal.
_JUST_UNDER_HALF = "0.49999999999999994D"

# Added to both indexes of a packed cell, to make them positive.
INDEX_OFFSET = 1 << 30


def is_valid_position(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Check that latitude and longitude are within their valid ranges. NaN is invalid."""
    return expr(
        f"{latitude} >= -90 AND {latitude} <= 90 AND {longitude} >= -180 AND {longitude} <= 180"
    )


def cell_index(
    degrees: str, cell_size: int = CELL_SIZE, limit: float = MAX_ABS_DEGREES
) -> Column:
    """Return the cell index along one axis, or null for NaN and magnitudes of `limit` or more."""
    microdegrees = (
        f"cast({degrees} * 1e6 + signum({degrees}) * {_JUST_UNDER_HALF} AS bigint)"
    )
    return expr(
        f"if(abs({degrees}) < {limit}D, floor({microdegrees} / {cell_size}), NULL)"
    )


def cell_of(
    cell_size: int = CELL_SIZE, latitude: str = "latitude", longitude: str = "longitude"
) -> list[Column]:
    """Return a position's cell as the columns `lat_idx` and `lon_idx`."""
    return [
        cell_index(latitude, cell_size).alias("lat_idx"),
        cell_index(longitude, cell_size).alias("lon_idx"),
    ]


def cell_centre(index: str, cell_size: int = CELL_SIZE) -> Column:
    """Return the centre of a cell along one axis, in degrees."""
    return expr(f"(2 * {index} + 1) * {cell_size} / 2e6")


def cell_key(
    lat_idx: str = "lat_idx", lon_idx: str = "lon_idx", cell_size: int = CELL_SIZE
) -> Column:
    """A cell's label, such as `40.7525,-73.9875`: its centre with four decimals, or more if the size needs them."""
    scale = next(
        places for places in (4, 5, 6, 7) if cell_size * 5 % 10 ** (7 - places) == 0
    )
    latitude, longitude = (
        cell_centre(index, cell_size).cast(f"decimal(18, {scale})").cast("string")
        for index in (lat_idx, lon_idx)
    )
    return concat(latitude, lit(","), longitude)


def pack_cell(lat_idx: str = "lat_idx", lon_idx: str = "lon_idx") -> Column:
    """Pack both indexes of a valid cell into one bigint that sorts by `lat_idx`, then `lon_idx`."""
    return expr(
        f"shiftleft({lat_idx} + {INDEX_OFFSET}L, 32) + {lon_idx} + {INDEX_OFFSET}L"
    )


def unpack_cell(cell: str, prefix: str = "") -> list[Column]:
    """Unpack a cell into the columns `<prefix>lat_idx` and `<prefix>lon_idx`."""
    return [
        expr(f"shiftright({cell}, 32) - {INDEX_OFFSET} AS {prefix}lat_idx"),
        expr(f"({cell} & {0xFFFFFFFF}) - {INDEX_OFFSET} AS {prefix}lon_idx"),
    ]


def packed_cell_offset(lat_cells: int, lon_cells: int) -> int:
    """Return the offset to add to a packed cell to move it `lat_cells` north and `lon_cells` east."""
    return (lat_cells << 32) + lon_cells


def cell_to_tile(cell: str, bits: int) -> Column:
    """Return the tile (2**bits cells per side) containing a packed cell, identified by its minimum cell."""
    mask = (1 << bits) - 1
    return expr(f"{cell} & ~{packed_cell_offset(mask, mask)}L")
