"""Earliest arrival times along time-respecting paths in a temporal graph."""

from contextlib import ExitStack
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from tillwatch.operators.asof import join_as_of
from tillwatch.operators.joins import lookup
from tillwatch.operators.ranking import get_max_row_per_group
from tillwatch.sources.workspace import ScratchTable, materialize_scoped

# Number of single-edge steps to run before paths are long enough to justify building shortcuts.
PLAIN_STEPS = 16


def compute_earliest_arrivals(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the earliest ``time`` at which each ``node`` is reachable from ``seeds``.

    ``seeds`` has ``node`` and ``time``; ``edges`` has ``src``, ``dst`` and ``time``. An edge can
    be traversed if its time is strictly after the arrival at its ``src``. Path length is unbounded.

    Each step traverses edges from the frontier (nodes whose arrival time just improved), then prunes
    edges that can no longer improve their destination. After ``PLAIN_STEPS`` steps, it also follows
    shortcuts built by path doubling. Shortcuts represent real paths, so they do not affect the result.
    They finish a chain in about log n more steps, unless other active edges arrive between its edges.
    """
    return materialize_scoped(lambda: _propagate_arrivals(seeds, edges)).rows


def _propagate_arrivals(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    time = col("time")
    all_hops = edges.select("src", "dst", time.alias("departs"), time.alias("arrives"))
    frontier = ScratchTable(_get_earliest_per_node(seeds))
    hops = ScratchTable(_filter_improving_hops(all_hops, frontier.rows))
    arrivals, shortcuts = [frontier], None
    for step in count():
        if not (frontier.row_count and hops.row_count):
            break
        candidates = _follow(hops.rows, frontier.rows)
        with ExitStack() as cleanup:
            if step >= PLAIN_STEPS:
                reached = ScratchTable(
                    _get_earliest_per_node(
                        *(cleanup.push(table).rows for table in arrivals)
                    )
                )
                base_paths = cleanup.push(shortcuts) if shortcuts else hops
                shortcuts = materialize_scoped(
                    lambda: _extend_hops(_prune_paths(base_paths, hops, reached))
                )
                arrivals = [reached]
                candidates = candidates.union(_follow(shortcuts.rows, reached.rows))
            frontier = ScratchTable(_get_earliest_per_node(candidates))
            arrivals.append(frontier)
            hops = ScratchTable(
                _filter_improving_hops(cleanup.push(hops).rows, frontier.rows)
            )
    return _get_earliest_per_node(*(table.rows for table in arrivals))


def _get_earliest_per_node(*arrivals: DataFrame) -> DataFrame:
    all_arrivals = reduce(lambda acc, df: acc.union(df), arrivals)
    return all_arrivals.groupBy("node").agg(F.min("time").alias("time"))


def _follow(hops: DataFrame, reached: DataFrame) -> DataFrame:
    """Return candidate arrivals from hops that depart after their source node was reached."""
    return (
        _filter_departures_after_arrival(hops, reached)
        .select("dst", "arrives")
        .toDF("node", "time")
    )


def _filter_departures_after_arrival(hops: DataFrame, reached: DataFrame) -> DataFrame:
    with_src_arrival = lookup(hops, reached.toDF("src", "time"), ["src"], "inner")
    return with_src_arrival.filter(col("departs") > col("time")).drop("time")


def _filter_improving_hops(hops: DataFrame, reached: DataFrame) -> DataFrame:
    """Keep hops that lead to an unreached destination or improve its arrival time."""
    with_dst_arrival = lookup(hops, reached.toDF("dst", "time"), ["dst"])
    return with_dst_arrival.filter(
        col("time").isNull() | (col("arrives") < col("time"))
    ).drop("time")


def _prune_paths(
    paths: ScratchTable, hops: ScratchTable, reached: ScratchTable
) -> DataFrame:
    """Keep paths that can improve an arrival time and whose source may be reached before departure."""
    earliest_possible = _get_earliest_per_node(
        reached.rows, hops.rows.select("dst", "arrives")
    )
    return _filter_departures_after_arrival(
        _filter_improving_hops(paths.rows, reached.rows), earliest_possible
    )


def _extend_hops(hops: DataFrame) -> DataFrame:
    """Prepend to each hop the latest hop arriving before it departs, if any. Preserves row count."""
    incoming = get_max_row_per_group(
        hops, ["dst", "arrives"], ["departs", "src"]
    ).select(
        col("dst").alias("via"),
        (col("arrives") + expr("INTERVAL 1 MICROSECOND")).alias("ready"),
        "src",
        "departs",
    )
    outgoing = hops.withColumnsRenamed({"src": "via", "departs": "leaves"})
    joined = join_as_of(outgoing, incoming, ["via"], "leaves", "ready")
    origin_cols = {
        "src": coalesce("src", "via"),
        "departs": coalesce("departs", "leaves"),
    }
    return joined.withColumns(origin_cols).select(hops.columns)
