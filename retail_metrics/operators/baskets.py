"""Products bought in the same orders.

Joining order lines with themselves would shuffle every line once per other line
of its order. Here an order's distinct products are gathered once, and its pairs are
made in the task that holds it and counted there before anything is shuffled. An
order with very many products is cut into blocks, and every two of its blocks are
dealt to a task of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_PRODUCTS = 128


def baskets_of(lines: DataFrame) -> DataFrame:
    """Each order's distinct products, ascending; at most the catalog, however often a line repeats."""
    return lines.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))


def pair_counts(baskets: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """(product_a, product_b, orders) for every two products that share a basket, ``product_a`` being smaller."""
    size = F.size("products")
    small = baskets.where(size <= block_products).select("products", F.col("products").alias("others"))
    cut = F.transform(
        F.sequence(F.lit(0), F.floor((size - 1) / block_products).cast("int")),
        lambda i: F.slice("products", i * block_products + 1, F.lit(block_products)),
    )
    blocks = baskets.where(size > block_products).select(cut.alias("blocks")).select("blocks", F.posexplode("blocks").alias("at", "products"))
    later = blocks.select("products", F.explode(F.slice("blocks", F.col("at") + 1, F.size("blocks"))).alias("others"))
    met = small.unionByName(later.repartition("products", "others"))
    first = met.select(F.explode("products").alias("product_a"), "others")
    pairs = first.select("product_a", F.explode(F.filter("others", lambda other: other > F.col("product_a"))).alias("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))


def bought_together(lines: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """Pairs of products with their shared orders, both confidences and the lift over chance.

    Needs ``order_id`` and ``product_id`` of any deliveries of the order lines: a line
    that was delivered again adds nothing to its order's set of products.
    """
    baskets = baskets_of(lines)
    pairs = pair_counts(baskets, block_products)
    singles = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    of = lambda side: singles.select(F.col("product").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
    total = baskets.agg(F.count(F.lit(1)).alias("baskets"))
    n = lambda name: F.col(name).cast("double")
    joined = pairs.join(of("a"), "product_a").join(of("b"), "product_b").crossJoin(F.broadcast(total))
    return joined.select(
        "product_a",
        "product_b",
        "orders",
        "orders_a",
        "orders_b",
        (n("orders") / n("orders_a")).alias("confidence_a_to_b"),
        (n("orders") / n("orders_b")).alias("confidence_b_to_a"),
        (n("orders") * n("baskets") / (n("orders_a") * n("orders_b"))).alias("lift"),
    )
