"""Graph algorithms on an edge DataFrame with ``source`` and ``target`` columns.

Both algorithms halve chains on each iteration, so the iteration count is logarithmic in the chain length.
Distances need extra iterations only where multiple paths repeatedly converge. Each iteration is written to
shared storage, so losing an executor requires recomputing at most part of one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from epispark.functions.columns import alias_columns, row_count, explode_rows
from epispark.operators.keys import group_for_join, prefixed_key
from epispark.operators.skew import (
    HotKeys,
    find_hot_keys,
    salted_join,
    with_group_aggregates,
)
from epispark.sources.workspace import checkpoint, counted_table, temporary_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (identified by its smallest node) and the component's ``size``.

    Edge direction and duplicate edges are ignored; self-loops are not allowed. Alternates the large-star and
    small-star steps of Kiveris et al. (2014) until every component is a star centred on its smallest node.
    """
    links = edges.select(
        *alias_columns(high=greatest("source", "target"), low=least("source", "target"))
    )
    with temporary_folder(edges.sparkSession, "components") as temp_dir:
        links, metrics = counted_table(links, temp_dir, moved="true")
        while metrics["moved"]:
            hot = find_hot_keys(_symmetrize_edges(links), ["node"], metrics["rows"])
            links, metrics = counted_table(
                _small_star(_large_star(links, hot), hot), temp_dir, moved="moved"
            )

        star_aggs = {"size": count("*"), "first_leaf": F.min("high")}
        leaves = with_group_aggregates(
            links, ["low"], star_aggs, find_hot_keys(links, ["low"], metrics["rows"])
        )
        # Emit each star's centre node once, alongside its first leaf.
        nodes = when(col("high") == col("first_leaf"), array("low", "high")).otherwise(
            array("high")
        )
        return checkpoint(
            leaves.select(
                *alias_columns(
                    node=explode(nodes), component="low", size=col("size") + 1
                )
            )
        )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        explode_rows(
            [{"node": "high", "other": "low"}, {"node": "low", "other": "high"}]
        )
    )


def _large_star(edges: DataFrame, hot: HotKeys) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        with_group_aggregates(
            _symmetrize_edges(edges), ["node"], {"smallest": F.min("other")}, hot
        )
        .where("other > node")
        .select(
            *alias_columns(
                high="other",
                low=least("node", "smallest"),
                moved=col("smallest") < col("node"),
            )
        )
    )


def _small_star(edges: DataFrame, hot: HotKeys) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of those neighbours."""
    needs_rewiring = col("low") != col("smallest")
    return (
        with_group_aggregates(edges, ["high"], {"smallest": F.min("low")}, hot)
        .select(
            *alias_columns(
                high=when(needs_rewiring, col("low")).otherwise(col("high")),
                low="smallest",
                moved=col("moved") | needs_rewiring,
            )
        )
        .groupBy("high", "low")
        .agg(F.max("moved").alias("moved"))
    )


def distances_from_roots(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``out_degree``, nearest ``root`` and ``distance`` from that root.

    A root is a node without incoming edges; ties go to the smallest root. Root and distance are null for nodes
    unreachable from any root. Duplicate edges are ignored; self-loops are not allowed.
    """
    with temporary_folder(edges.sparkSession, "distances") as temp_dir:
        edges, metrics = counted_table(
            edges.select("source", "target").distinct(), temp_dir
        )
        endpoints = explode_rows(
            [
                {"node": "source", "leaves": lit(True)},
                {"node": "target", "leaves": lit(False)},
            ]
        )
        nodes = (
            edges.select(endpoints)
            .groupBy("node")
            .agg(*alias_columns(out_degree=count_if("leaves"), is_root=F.min("leaves")))
        )
        sources = nodes.select(*alias_columns(source="node", from_root="is_root"))
        hot = find_hot_keys(edges, ["source"], metrics["rows"])
        paths = salted_join(
            edges, sources, "source", spread_by="target", hot=hot
        ).withColumn("length", lit(1))

        paths, metrics = counted_table(
            paths, temp_dir, improved="from_root", open="NOT from_root"
        )
        max_length = metrics["rows"]
        while metrics["improved"] and metrics["open"]:
            hot = find_hot_keys(
                paths.where("NOT from_root"), ["source"], metrics["open"]
            )
            extended = _extend_backwards(paths, hot).where(col("length") <= max_length)
            paths, metrics = counted_table(
                extended,
                temp_dir,
                improved="from_root AND is_new",
                open="NOT from_root",
            )

        reachable = paths.where("from_root").select(
            col("target").alias("node"), "source", "length"
        )
        is_root = col("is_root")
        return checkpoint(
            nodes.join(reachable, "node", "left").select(
                "node",
                "out_degree",
                when(is_root, col("node")).otherwise(col("source")).alias("root"),
                when(is_root, 0).otherwise(col("length")).cast("int").alias("distance"),
            )
        )


def _extend_backwards(paths: DataFrame, hot: HotKeys) -> DataFrame:
    """Extend each path that does not start at a root by prepending the best path into its source.

    If that is the source's only incoming path, ignoring one from the path's own target, the extended path
    replaces the original, so path lengths along a chain double on each iteration. Otherwise the original is
    kept and retried as the source's distance improves. All distances are final once an iteration improves none.
    """
    sort_key = struct((~col("from_root")).alias("is_open"), "length", "source")
    incoming_paths = group_for_join(
        paths.select(*alias_columns(source="target", way=sort_key)), "source"
    ).agg(row_count("ways"), *alias_columns(best=F.min("way"), worst=F.max("way")))
    predecessor_cols = {
        "way": expr("if(best.source = target, worst, best)"),
        "is_only_way": expr(
            "ways = 1 OR (ways = 2 AND target IN (best.source, worst.source))"
        ),
    }
    path_cols = ["target", "source", "length", "from_root"]
    extended = {
        "target": "target",
        "source": col("way.source"),
        "length": col("length").cast("long") + col("way.length"),
        "from_root": ~col("way.is_open"),
        "is_new": lit(True),
        "wanted": expr("is_only_way OR NOT way.is_open"),
    }
    unchanged = {name: name for name in path_cols} | {
        "is_new": lit(False),
        "wanted": ~col("is_only_way"),
    }
    candidates = (
        salted_join(
            paths.where("NOT from_root"),
            incoming_paths,
            "source",
            spread_by="target",
            hot=hot,
        )
        .withColumns(predecessor_cols)
        .select(explode_rows([extended, unchanged]))
        .where("wanted AND source != target")
        .drop("wanted")
        .unionByName(
            paths.where("from_root").select(*path_cols, lit(False).alias("is_new"))
        )
    )
    # Keep the shortest path per target for paths from a root, and per (source, target) pair for the rest.
    non_root_source = when(~col("from_root"), col("source"))
    return (
        candidates.groupBy(
            *prefixed_key(candidates, ["target"]), non_root_source, "from_root"
        )
        .agg(F.min(struct("length", "source", "is_new")).alias("shortest"))
        .select("target", "from_root", "shortest.*")
    )
