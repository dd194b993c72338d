"""Exact item co-occurrence counts that avoid a full self-join of very large baskets.

Pairs are generated from tiles of bounded size, and a typical basket is a single tile. Larger baskets
use a prefix filter (Chaudhuri, Ganti and Kaushik, ICDE 2006): a pair that shares k baskets still
co-occurs in at least one when each item is excluded from its k - 1 largest. Those memberships are
therefore excluded from candidate generation and only looked up for pairs found in other baskets.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.scratch import checkpoint, write_scratch_and_count

ITEMS_PER_TILE = 256


def find_frequent_pairs(
    basket_items_df: DataFrame, min_baskets: int, tile_items: int = ITEMS_PER_TILE
) -> DataFrame:
    """Return item pairs ``a`` < ``b`` that share at least ``min_baskets`` baskets, with the count in ``together``.

    ``basket_items_df`` must have distinct, non-null (``basket``, ``item``) rows. It is read several times.
    """
    large_sizes_df, large_basket_count = write_scratch_and_count(
        _count_basket_sizes(basket_items_df).filter(f"size > {tile_items}")
    )
    if not large_basket_count:
        return _count_pairs(_pairs_within_tiles(basket_items_df, ["basket"])).filter(
            f"together >= {min_baskets}"
        )

    large_baskets_df = checkpoint(
        join_lookup(basket_items_df, large_sizes_df, "basket", "inner")
    )
    size_rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    )
    excluded_df = checkpoint(
        large_baskets_df.withColumn("place", size_rank).filter(f"place < {min_baskets}")
    )
    tiled_df = _assign_tiles(
        large_baskets_df.join(excluded_df, ["basket", "item"], "anti").drop("size"),
        tile_items,
    )
    candidates_df = _count_pairs(
        _pairs_within_tiles(
            join_lookup(basket_items_df, large_sizes_df, "basket", "anti"), ["basket"]
        )
        .union(_pairs_within_tiles(tiled_df, ["basket", "tile"]))
        .union(_pairs_across_tiles(tiled_df))
    )
    return _add_excluded_basket_counts(
        candidates_df, excluded_df, large_baskets_df, min_baskets
    ).filter(f"together >= {min_baskets}")


def _count_basket_sizes(basket_items_df: DataFrame) -> DataFrame:
    return basket_items_df.groupBy("basket").agg(F.count("*").alias("size"))


def _count_pairs(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.groupBy("a", "b").agg(F.count("*").alias("together"))


def _pairs_within_tiles(basket_items_df: DataFrame, tile_keys: list[str]) -> DataFrame:
    return (
        basket_items_df.groupBy(tile_keys)
        .agg(F.expr("sort_array(collect_list(item)) AS items"))
        .selectExpr("items", "posexplode(items) AS (place, b)")
        .selectExpr("explode(slice(items, 1, place)) AS a", "b")
    )


def _assign_tiles(basket_items_df: DataFrame, tile_items: int) -> DataFrame:
    with_size_df = join_lookup(
        basket_items_df, _count_basket_sizes(basket_items_df), "basket", "inner"
    )
    tile_expr = f"pmod(xxhash64(item), ceil(size / {tile_items})) AS tile"
    return checkpoint(with_size_df.selectExpr("basket", "item", tile_expr))


def _pairs_across_tiles(tiled_df: DataFrame) -> DataFrame:
    """Pair each tile's items with those of earlier tiles in its basket, distributing the work across all tasks."""
    tiles_df = tiled_df.groupBy("basket", "tile").agg(
        F.collect_list("item").alias("items")
    )
    later_tiles_df = tiles_df.filter("tile > 0").selectExpr(
        "basket", "items AS others", "explode(sequence(0, tile - 1)) AS tile"
    )
    shuffle_partitions = int(
        tiled_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        join_lookup(later_tiles_df, tiles_df, ["basket", "tile"], "inner")
        .repartition(shuffle_partitions, "basket", "tile", F.array_min("others"))
        .selectExpr("others", "explode(items) AS one")
        .selectExpr("one", "explode(others) AS other")
        .selectExpr("least(one, other) AS a", "greatest(one, other) AS b")
    )


def _add_excluded_basket_counts(
    candidates_df: DataFrame,
    excluded_df: DataFrame,
    large_baskets_df: DataFrame,
    min_baskets: int,
) -> DataFrame:
    """Add to each candidate pair's count the shared baskets that either item was excluded from."""
    excluded_by_item_df = excluded_df.groupBy("item").agg(F.collect_list("basket"))
    for side in ("a", "b"):
        candidates_df = join_lookup(
            candidates_df, excluded_by_item_df.toDF(side, f"skipped_{side}"), side
        )
    unchecked_expr = (
        "array_union(coalesce(skipped_a, array()), coalesce(skipped_b, array()))"
    )
    viable_pairs_df = checkpoint(
        candidates_df.selectExpr(
            "a", "b", "together", f"{unchecked_expr} AS unchecked"
        ).filter(f"together + size(unchecked) >= {min_baskets}")
    )
    shared_baskets_df = viable_pairs_df.selectExpr(
        "a", "b", "explode(unchecked) AS basket"
    )
    for side in ("a", "b"):
        membership_df = large_baskets_df.selectExpr("basket", f"item AS {side}")
        shared_baskets_df = join_lookup(
            shared_baskets_df, membership_df, ["basket", side], "semi"
        )
    counts_df = viable_pairs_df.drop("unchecked").unionByName(
        _count_pairs(shared_baskets_df)
    )
    return counts_df.groupBy("a", "b").agg(F.sum("together").alias("together"))
