"""Exact nearest-neighbour search within a time window, at any point density.

Each probe starts at the largest radius at which its grid cell is not dense, and expands the radius only if it finds
no match. Targets at the same location are grouped into one *spot* per period to avoid pairwise comparisons. Distances
are computed only for spots that pass a bounding-box filter.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    xxhash64,
)

from curbflow.operators.json_records import with_pushdown_barrier
from curbflow.operators.ordering import PartitionedOrdering
from curbflow.storage import checkpointed, stored

# In two dimensions, a probe starts in a cell with at most this many spots, if the smallest radius allows.
SPOTS_PER_CELL = 64

# Cell side length as a multiple of the radius. Larger cells mean less probe replication but more candidate spots.
_CELL_RADII = 3


@dataclass(frozen=True)
class NearestSearchSpec:
    """Search parameters. A target must occur `earliest` to `latest` microseconds after its probe.

    `distance` is a SQL expression over the probe's `place` and the target's `other` that is null if they are out of
    range. `axes` are SQL templates in which `{0}` is a location. On each axis, two in-range locations must differ by at
    most their distance and by at most the last of the ascending `radii`, with a rounding tolerance of 0.5.
    """

    earliest: int
    latest: int
    distance: str
    axes: Sequence[str]
    radii: list[int]

    def period_of(self, micros: str) -> str:
        """Return a SQL expression for the period containing `micros`. A period is a time bucket one window long."""
        return f"floor(({micros}) / {self.latest - self.earliest})"

    @property
    def coordinates(self) -> list[str]:
        """Names of the columns added by `with_coordinates`."""
        return [f"axis_{i}" for i in range(len(self.axes))]

    @property
    def spots_per_cell(self) -> int:
        """Spot count above which a cell is dense. It grows with each axis, as a radius then covers less of a cell."""
        return SPOTS_PER_CELL * len(self.axes) // 2

    def with_coordinates(self, df: DataFrame, location_col: str) -> DataFrame:
        """Add the coordinate of `location_col` on each axis, rounded down."""
        axis_exprs = (expr(f"floor({axis.format(location_col)})") for axis in self.axes)
        return df.withColumns(dict(zip(self.coordinates, axis_exprs)))

    def cell_of(self, radius: int | str, offset: int = 0) -> list[str]:
        """Return SQL expressions for a row's cell index on each axis, after adding `offset` to its coordinates."""
        return [
            f"floor(({name} + {offset}) / ({_CELL_RADII} * {radius}))"
            for name in self.coordinates
        ]


class TargetIndex:
    """Spatial index over target rows with `key`, `id`, `place` and `micros` columns."""

    def __init__(self, targets_df: DataFrame, spec: NearestSearchSpec):
        self._search = spec
        period_sql = f"{spec.period_of('micros')} AS period"
        self._rows = targets_df.selectExpr(
            "key", "id", "place AS other", "micros", period_sql
        )
        agg_exprs = (
            "min(struct(id, micros)) least",
            "min(micros) first",
            "max(micros) last",
            "count(*) > 1 shared",
        )
        spots_df = self._rows.groupBy("key", "other", "period").agg(
            *map(expr, agg_exprs)
        )
        spots_df = spec.with_coordinates(spots_df, "other")
        self._spots = checkpointed(
            spots_df.withColumn("spot", monotonically_increasing_id())
        )
        cell_counts_df = self._in_cells(self._spots, "period").groupBy("cell").count()
        self._crowded = stored(
            cell_counts_df.filter(col("count") > spec.spots_per_cell).select("cell")
        )

    def nearest(self, probes_df: DataFrame) -> DataFrame:
        """Find each probe's nearest `target` with the same key, excluding itself. Probes use the targets' schema.

        Returns `key`, `id`, `distance` and `target` for each matched probe. The lowest id breaks ties.
        """
        radii = self._search.radii
        window_exprs = (
            f"micros + {self._search.earliest} AS since",
            f"micros + {self._search.latest} AS until",
        )
        probes_df = self._search.with_coordinates(
            probes_df.selectExpr("key", "id", "place", *window_exprs), "place"
        )
        probes_df = checkpointed(self._with_first_radius(probes_df))
        min_radius = probes_df.agg(F.min("radius")).first()[0] or radii[-1]
        unmatched_df, match_dfs = probes_df.limit(0), []
        for radius in radii[radii.index(min_radius) :]:
            unmatched_df = unmatched_df.unionByName(
                probes_df.filter(col("radius") == radius)
            )
            match_dfs.append(checkpointed(self._best_within(unmatched_df, radius)))
            if radius < radii[-1]:
                unmatched_df = checkpointed(
                    unmatched_df.join(match_dfs[-1], ["key", "id"], "left_anti")
                )
        return reduce(DataFrame.union, match_dfs)

    def _in_cells(self, df: DataFrame, period_sql: str) -> DataFrame:
        """Explode each row by radius `level` and add the hash of its `cell` at that level."""
        cell_sql = ", ".join(self._search.cell_of("radius"))
        df = df.select(
            "*", posexplode(lit(self._search.radii)).alias("level", "radius")
        )
        return df.selectExpr(
            "*", f"xxhash64(level, key, {period_sql}, {cell_sql}) AS cell"
        )

    def _with_first_radius(self, probes_df: DataFrame) -> DataFrame:
        """Add the initial `radius`, one level below the probe's first dense cell. This affects only performance."""
        cells_df = self._in_cells(
            probes_df, self._search.period_of("(since + until) div 2")
        )
        levels_df = (
            cells_df.join(self._crowded, "cell")
            .groupBy("key", "id")
            .agg(F.min("level").alias("level"))
        )
        level = expr(f"greatest(coalesce(level, {len(self._search.radii)}) - 1, 0)")
        return probes_df.join(levels_df, ["key", "id"], "left").withColumn(
            "radius", lit(self._search.radii)[level]
        )

    def _candidates(self, probes_df: DataFrame, radius: int) -> DataFrame:
        """Join each probe to the spots in its time window that are within `radius` on every axis.

        Most spots in the joined cells are further away. A bounding-box filter drops them without computing distances.
        """
        spec, padded_radius = self._search, radius + 1
        cell_cols = [f"cell_{i}" for i in range(len(spec.axes))]
        spots_df = self._spots.withColumns(
            dict(zip(cell_cols, map(expr, spec.cell_of(radius))))
        )
        spots_df = spots_df.withColumnsRenamed(
            {name: f"other_{name}" for name in spec.coordinates}
        )
        probes_df = probes_df.selectExpr("*", "explode(array(-1, 1)) AS side")
        probes_df = probes_df.selectExpr(
            "*", f"{spec.period_of('if(side < 0, since, until)')} AS period"
        )
        for name, low, high in zip(
            cell_cols,
            spec.cell_of(radius, -padded_radius),
            spec.cell_of(radius, padded_radius),
        ):
            probes_df = probes_df.selectExpr(
                "*", f"explode(sequence({low}, {high})) AS {name}"
            )
        # Sorting is fastest when the first join key has high cardinality.
        probes_df, spots_df = (
            df.withColumn("cell", xxhash64("key", "period", *cell_cols))
            for df in (probes_df, spots_df)
        )
        return (
            probes_df.join(spots_df, ["cell", "key", "period"])
            .filter(
                " AND ".join(
                    f"abs({name} - other_{name}) <= {padded_radius}"
                    for name in spec.coordinates
                )
            )
            .filter("first <= until AND last >= since AND (shared OR least.id != id)")
        )

    def _best_within(self, probes_df: DataFrame, radius: int) -> DataFrame:
        """Find each probe's nearest target within `radius`. The largest radius accepts any non-null distance."""
        spec = self._search
        matches_df = checkpointed(
            with_pushdown_barrier(
                self._candidates(probes_df, radius), "distance", expr(spec.distance)
            )
            .filter(
                f"distance <= {radius}"
                if radius < spec.radii[-1]
                else "distance IS NOT NULL"
            )
            .withColumn(
                "fits", expr("least.id != id AND least.micros BETWEEN since AND until")
            )
            .withColumn(
                "doubt",
                expr(
                    "if(fits, NULL, struct(spot, side, if(side < 0, -since, until) AS at))"
                ),
            )
            .groupBy("id", "key", "doubt")
            .agg(expr("min(struct(distance, least.id AS target)) AS best"))
        )
        resolved_df = matches_df.filter("doubt IS NULL").select("key", "id", "best.*")
        unresolved_df = matches_df.filter("doubt IS NOT NULL").select(
            "key", "id", "best.distance", "doubt.*"
        )
        if unresolved_df.isEmpty():
            return resolved_df
        by_probe = resolved_df.union(self._least_in_window(unresolved_df)).groupBy(
            "key", "id"
        )
        return by_probe.agg(expr("min(struct(distance, target)) AS best")).select(
            "key", "id", "best.*"
        )

    def _least_in_window(self, unresolved_df: DataFrame) -> DataFrame:
        """Find a spot's lowest eligible target id when its lowest id is the probe itself or outside the time window.

        A window is as long as a period, so it covers either the start or the end of a spot's period. With probes and
        targets sorted together from that side, the result is the running minimum id, or the running second smallest
        if the minimum is the probe itself.
        """
        targets_df = self._rows.join(
            self._spots.filter("shared"), ["key", "other", "period"]
        )
        targets_df = targets_df.selectExpr("*", "explode(array(-1, 1)) AS side")
        # The bitwise complement reverses the id order, so a running maximum finds the lowest id.
        targets_df = targets_df.selectExpr(
            "spot", "side", "side * micros AS at", "0 AS asks", "id", "~id AS merit"
        )
        df = checkpointed(
            unresolved_df.withColumn("asks", lit(1)).unionByName(
                targets_df, allowMissingColumns=True
            )
        )
        ordering = PartitionedOrdering.balanced(
            df, ["spot", "side"], ["at", "asks", "id"]
        )
        df = ordering.with_max_before(df, "merit", "best")
        df = df.withColumn(
            "beaten",
            expr("if(merit IS NULL OR best IS NULL, NULL, least(merit, best))"),
        )
        df = ordering.with_max_before(df, "beaten", "second").filter("asks = 1")
        return df.selectExpr(
            "key", "id", "distance", "~if(best = ~id, second, best) AS target"
        ).dropna()
