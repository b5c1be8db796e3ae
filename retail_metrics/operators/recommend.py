"""Recommending products to customers from what sells and what is bought together.

A product's score for a customer is its share of all purchases, raised by its
strongest tie to something the customer has bought. A tie exists where two products
share more orders than chance explains. Products without a tie keep their share, so
of them only the best sellers that the customer lacks can make the list: a list is
exact although just a few products per purchase are ever scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_metrics.operators.baskets import bought_together
from retail_metrics.operators.running import with_running_totals
from retail_metrics.session import stored

LEAST_DEVIATION = 4.0  # standard deviations that shared orders must exceed their expected number by
PRIOR_ORDERS = 5.0  # expected orders added to both sides of a ratio, so that small counts say little
HEAD = 100  # best sellers that every customer's candidates are taken from first
WORD = 63  # places that one number marks, a bit each


def product_ties(lines: DataFrame) -> DataFrame:
    """(product_id, other_id, tie): how many times likelier ``other_id`` gets beside ``product_id``, both ways round."""
    pairs = bought_together(lines).withColumn("expected", F.col("orders") / F.col("lift"))
    # The root of a chance count varies by one half, whatever its mean.
    tied = pairs.where(2 * (F.sqrt("orders") - F.sqrt("expected")) > LEAST_DEVIATION)
    tie = (F.col("orders") + PRIOR_ORDERS) / (F.col("expected") + PRIOR_ORDERS)
    ways = F.array(*(F.struct(F.col(a).alias("product_id"), F.col(b).alias("other_id"), tie.alias("tie")) for a, b in (("product_a", "product_b"), ("product_b", "product_a"))))
    return tied.select(F.inline(ways))


def ranked_sellers(purchases: DataFrame, catalog: DataFrame) -> DataFrame:
    """(product_id, share, place): purchased catalog products by falling number of purchases, from place 1."""
    sold = purchases.groupBy("product_id").agg(F.count(F.lit(1)).alias("sold"))
    every = purchases.agg(F.count(F.lit(1)).alias("all"))
    offered = sold.join(catalog.select("product_id").distinct(), "product_id", "left_semi").crossJoin(F.broadcast(every))
    placed = with_running_totals(offered, [F.desc("sold"), "product_id"], {"before": F.lit(1)})
    return placed.select("product_id", (F.col("sold") / F.col("all")).alias("share"), (F.col("before") + 1).alias("place"))


def held_of_first(purchases: DataFrame, first: DataFrame, head: int) -> DataFrame:
    """(customer_id, held): which of the ``head`` first sellers each customer has, a bit per place.

    Numbers of fixed size keep a customer at a few bytes, however much was bought.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), "bit")
    words = [F.bit_or(F.when(F.col("word") == i, bit).otherwise(F.lit(0).cast("long"))) for i in range(-(-head // WORD))]
    return purchases.join(F.broadcast(first.select("product_id", "word", "bit")), "product_id", "left").groupBy("customer_id").agg(F.array(*words).alias("held"))


def beyond_first(bought: DataFrame, sellers: DataFrame, k: int, head: int) -> DataFrame:
    """(customer_id, product_id, score): sellers after the first ``head`` that can be among a customer's ``k`` best missing ones."""
    # With n products bought, the k best missing ones are among the first n + k sellers.
    reach = bought.groupBy("customer_id").agg((F.count(F.lit(1)) + k).alias("reach")).where(F.col("reach") > head)
    places = reach.select("customer_id", F.explode(F.sequence(F.lit(head + 1).cast("long"), "reach")).alias("place"))
    return places.join(sellers, "place").select("customer_id", "product_id", F.col("share").alias("score"))


def recommendations(purchases: DataFrame, ties: DataFrame, catalog: DataFrame, k: int = 10, head: int = HEAD) -> DataFrame:
    """(customer_id, rank, product_id, score): the ``k`` best products that each customer hasn't bought.

    ``purchases`` has one row per customer, order and product; ``catalog`` the products
    on offer. Equal scores go to the smaller product. Customers who bought every offered
    product that ever sold get none.

    The best sellers that a customer lacks are read off one short list beside the customer's
    row. Only products with a tie, and those of customers who have nearly the whole list,
    become rows of their own.
    """
    sellers = ranked_sellers(purchases, catalog)
    at = F.col("place") - 1
    first = sellers.where(F.col("place") <= head).withColumns({"word": F.floor(at / WORD).cast("int"), "bit": (at % WORD).cast("int")})
    customers = stored(held_of_first(purchases, first, head), "recommendations")
    has = F.aggregate("held", F.lit(0), lambda n, word: n + F.bit_count(word))
    # Both are mostly short. Once written, their size is known, and purchases needn't be shuffled to meet them.
    wide = stored(customers.where(has > head - k).select("customer_id"), "recommendations")
    # What a purchase points to, weighed before customers come in; a tie only ever raises a share.
    raised = (F.col("share") * F.greatest("tie", F.lit(1.0))).alias("score")
    tied = stored(ties.join(sellers.select(F.col("product_id").alias("other_id"), "share"), "other_id").select("product_id", "other_id", raised), "recommendations")
    drawn = purchases.join(tied, "product_id").select("customer_id", F.col("other_id").alias("product_id"), "score")
    bought_wide = purchases.join(wide, "customer_id", "left_semi").select("customer_id", "product_id").distinct()
    # Purchases meet the candidates as rows without a score; those that can't meet any stay out.
    bought_tied = purchases.join(tied.select(F.col("other_id").alias("product_id")).distinct(), "product_id", "left_semi").select("customer_id", "product_id")
    own = bought_wide.unionByName(bought_tied).withColumn("score", F.lit(None).cast("double"))
    met = drawn.unionByName(beyond_first(bought_wide, sellers, k, head)).unionByName(own)
    missing = met.groupBy("customer_id", "product_id").agg(F.max("score").alias("score"), F.bool_or(F.col("score").isNull()).alias("bought")).where("NOT bought")
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    entry = lambda score, product: F.struct((-score).alias("order"), product.alias("product_id"))
    more = missing.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).groupBy("customer_id").agg(F.collect_list(entry(F.col("score"), F.col("product_id"))).alias("more"))

    listed = first.agg(F.array_sort(F.collect_list(F.struct("place", "word", "bit", "product_id", "share"))).alias("first"))
    lacks = lambda seller: F.getbit(F.get("held", seller["word"]), seller["bit"]) == 0
    near = F.transform(F.slice(F.filter(F.slice("first", F.lit(1), has + k), lacks), 1, k), lambda seller: entry(seller["share"], seller["product_id"]))
    merged = customers.join(more, "customer_id", "left").crossJoin(F.broadcast(listed)).select("customer_id", near.alias("near"), F.coalesce("more", F.array()).alias("more"))
    others = F.filter("near", lambda seller: ~F.exists("more", lambda other: other["product_id"] == seller["product_id"]))
    ranked = merged.select("customer_id", F.posexplode(F.slice(F.array_sort(F.concat("more", others)), 1, k)).alias("at", "seller"))
    return ranked.select("customer_id", (F.col("at") + 1).alias("rank"), "seller.product_id", (-F.col("seller.order")).alias("score"))


def hidden_last_orders(orders: DataFrame, purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Purchases before and in each customer's last order; customers with a single order stay whole."""
    last = orders.groupBy("customer_id").agg(F.max(F.struct("order_date", "order_id"))["order_id"].alias("order_id"), F.count(F.lit(1)).alias("orders"))
    hidden = last.where("orders > 1").select("order_id")
    return purchases.join(hidden, "order_id", "left_anti"), purchases.join(hidden, "order_id", "left_semi")


def hit_rate(recommended: DataFrame, known: DataFrame, hidden: DataFrame) -> DataFrame:
    """Of the customers who bought something new in their hidden order, how many had a product of it recommended."""
    new = hidden.select("customer_id", "product_id").distinct().join(known, ["customer_id", "product_id"], "left_anti")
    marked = new.join(recommended.select("customer_id", "product_id", F.lit(1).alias("hit")), ["customer_id", "product_id"], "left")
    per_customer = marked.groupBy("customer_id").agg(F.coalesce(F.max("hit"), F.lit(0)).alias("hit"))
    return per_customer.agg(F.count(F.lit(1)).alias("customers"), F.coalesce(F.sum("hit"), F.lit(0)).alias("hits")).withColumn("hit_rate", F.try_divide("hits", "customers"))
