"""Reports by state, city and grid cell."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from milepost.functions.geo import cell_index, exact_degrees, has_position
from milepost.functions.rollups import rollup_level
from milepost.functions.times import utc_day
from milepost.operators.components import with_component
from milepost.operators.joins import lookup_join
from milepost.operators.quantiles import compute_cumulative_counts, discrete_percentile
from milepost.records.readings import clock_time, is_speeding
from milepost.records.registry import get_registered_plates
from milepost.schemas import PLATE
from milepost.scratch import materialize

# Cell ids use column-major order, so they sort like (cell_x, cell_y).
_CELL_X_STRIDE = 2**32
_FORWARD_NEIGHBOUR_OFFSETS = (1, _CELL_X_STRIDE - 1, _CELL_X_STRIDE, _CELL_X_STRIDE + 1)


def rollup_by_location(violations: DataFrame) -> DataFrame:
    """Roll up violations by state, city and day; ``level`` identifies the aggregation level."""
    keys = ("state", "city", "day")
    # Pre-aggregate by plate so the rollup has fewer rows to expand into its four levels.
    plates = violations.withColumn("day", utc_day(clock_time())).groupBy(*keys, PLATE)
    plates = plates.agg(*_partial_speed_aggs(), F.max("speed").alias("max_speed"))
    totals = plates.rollup(*keys).agg(
        rollup_level("day", "city", "state", "all"),
        *_final_speed_aggs(),
        F.max("max_speed").alias("max_speed"),
    )
    return totals.select(
        "level", *keys, "violations", "plates", "mean_speed", "max_speed"
    )


def compute_speed_percentiles(
    readings: DataFrame, percents: Sequence[int] = (50, 85, 95)
) -> DataFrame:
    """Compute exact, non-interpolated speed percentiles and the violation rate per city."""
    histogram = compute_cumulative_counts(
        readings.dropna(subset="speed"), ["state", "city"], "speed"
    )
    violation_count = F.sum(when(is_speeding(), col("count")).otherwise(0))
    return histogram.groupBy("state", "city").agg(
        F.sum("count").alias("readings"),
        *[
            discrete_percentile("speed", percent).alias(f"p{percent}")
            for percent in percents
        ],
        (violation_count / F.sum("count")).alias("violation_share"),
    )


def simulate_speed_limits(
    readings: DataFrame, registry: DataFrame, limits: Sequence[int] = range(60, 111, 5)
) -> DataFrame:
    """Count the violations, plates and alerts each state would have under each speed limit."""
    counts_by_limit = [
        struct(
            lit(limit).alias("speed_limit"), count_if(is_speeding(limit)).alias("above")
        )
        for limit in limits
    ]
    plates = readings.dropna(subset="speed").groupBy("state", PLATE)
    plates = plates.agg(array(*counts_by_limit).alias("scenarios"))
    registered = get_registered_plates(registry).withColumn("registered", lit(True))
    scenarios = lookup_join(plates, registered, [PLATE], "left").select(
        "*", inline("scenarios")
    )
    return scenarios.groupBy("state", "speed_limit").agg(
        F.sum("above").alias("violations"),
        count_if(isnotnull(PLATE) & (col("above") > 0)).alias("plates"),
        F.sum(when(col("registered"), col("above")).otherwise(0)).alias("alerts"),
    )


def build_heatmap(
    violations: DataFrame, zoom_levels: Sequence[int] = (1, 10, 100)
) -> DataFrame:
    """Aggregate violations per grid cell at each zoom level, given in cells per degree."""
    zoom = explode(lit(list(zoom_levels))).alias("cells_per_degree")
    cells = _with_cell(
        _filter_with_coordinates(violations).select("*", zoom), col("cells_per_degree")
    )
    keys = ("cells_per_degree", "cell_x", "cell_y")
    return (
        cells.groupBy(*keys, PLATE)
        .agg(*_partial_speed_aggs())
        .groupBy(*keys)
        .agg(*_final_speed_aggs())
    )


def find_hotspots(
    violations: DataFrame, cells_per_degree: int = 100, min_violations: int = 5
) -> DataFrame:
    """Return dense grid cells, labelled by region (a connected component of adjacent dense cells).

    ``region_x`` and ``region_y`` identify each region by its minimum ``(cell_x, cell_y)``.
    """
    counts = _with_cell(_filter_with_coordinates(violations), cells_per_degree).groupBy(
        "cell_x", "cell_y"
    )
    counts = counts.agg(count("*").alias("violations"))
    cell_id = col("cell_x") * _CELL_X_STRIDE + col("cell_y")
    is_dense = col("violations") >= min_violations
    dense_cells = materialize(counts.where(is_dense).withColumn("cell", cell_id))

    neighbour_id = explode(
        array(*[col("cell") + offset for offset in _FORWARD_NEIGHBOUR_OFFSETS])
    )
    neighbours = dense_cells.select("cell", neighbour_id.alias("other"))
    edges = neighbours.join(dense_cells.select(col("cell").alias("other")), "other")
    cells = with_component(dense_cells, "cell", edges, "region")
    regions = cells.groupBy("region").agg(
        min_by("cell_x", "cell").alias("region_x"),
        min_by("cell_y", "cell").alias("region_y"),
        count("*").alias("region_cells"),
        F.sum("violations").alias("region_violations"),
    )
    return lookup_join(cells, regions, ["region"]).drop("cell", "region")


def _filter_with_coordinates(df: DataFrame) -> DataFrame:
    coordinates = {name: exact_degrees(name) for name in ("longitude", "latitude")}
    return df.where(has_position()).withColumns(coordinates)


def _with_cell(df: DataFrame, cells_per_degree: Column | int) -> DataFrame:
    return df.withColumns(
        {
            "cell_x": cell_index(col("longitude"), cells_per_degree),
            "cell_y": cell_index(col("latitude"), cells_per_degree),
        }
    )


def _partial_speed_aggs() -> list[Column]:
    return [
        count("*").alias("rows"),
        count("speed").alias("speeds"),
        F.sum("speed").alias("speed_sum"),
    ]


def _final_speed_aggs() -> list[Column]:
    """Return aggregates that merge the per-plate results of ``_partial_speed_aggs``."""
    return [
        F.sum("rows").alias("violations"),
        count_distinct(PLATE).alias("plates"),
        try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("mean_speed"),
    ]
