"""Sets of three or more products that customers order together.

Only the largest set is listed for the same orders: a set to which all of its
orders would add a further product is left out.  Such closed sets tell
everything about the smaller ones, of which there can be far too many.

The work is split by product.  A set is found in the group of its rarest
product, which gets all orders with that product and at least two more frequent
ones.  The most common products therefore have small groups.  An order's products
take part in a group only if enough orders hold them together with the group's
product, since no set can have the others; most orders then drop out.  Equal
orders go there as one row with their number.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from orderlake.session import checkpointed, shuffle_partitions
from orderlake.sources import tables

MIN_ORDERS = 2
MIN_PRODUCTS = 3


def closed_sets(orders: list[list], counts: list[int], rarest: tuple, min_orders: int) -> Iterator[tuple[list, int]]:
    """Closed sets whose rarest product is ``rarest``, with the number of orders that hold each.

    Products are ``(frequency, id)``, and all orders hold ``rarest``.  A closed set
    is extended by one product at a time to the closed set of the orders left;
    each is reached only over its own smallest way, the one that adds no product
    before the last one added.  A step looks only at the orders that hold its set,
    so rare sets are cheap however many orders there are.
    """
    todo = [(range(len(orders)), rarest, [])]
    while todo:
        held, last, before = todo.pop()
        having: dict[tuple, list[int]] = defaultdict(list)
        for i in held:
            for p in orders[i]:
                having[p].append(i)
        products = sorted(p for p, some in having.items() if len(some) == len(held))
        if [p for p in products if p < last] != [p for p in before if p < last]:
            continue
        yield products, sum(counts[i] for i in held)
        todo += [(some, p, products) for p, some in having.items()
                 if p > last and len(some) < len(held) and sum(counts[i] for i in some) >= min_orders]


def shared_pairs(baskets: DataFrame) -> DataFrame:
    """Each basket's pairs of products, once: ``basket, count, rarer, other, both``.

    A basket takes part in the group of each product that has two more frequent
    ones in it.  One product of a pair at least does, and ``both`` may do.
    """
    return baskets.select("*", F.posexplode(F.slice(
        "products", F.lit(1), F.size("products") - (MIN_PRODUCTS - 1))).alias("at", "rarer")).select(
        "basket", "count", "rarer", F.element_at("products", -MIN_PRODUCTS).alias("last"),
        F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("other")).select(
        "basket", "count", "rarer", "other", (F.col("other") <= F.col("last")).alias("both"))


def frequent_product_sets(order_lines: DataFrame, min_orders: int = MIN_ORDERS) -> DataFrame:
    """``products, orders``: closed sets of at least three products that ``min_orders`` orders hold."""
    # an order with fewer products holds no set
    orders = checkpointed(order_lines.filter(F.col("order_id").isNotNull()).groupBy("order_id")
                          .agg(F.collect_set("product_id").alias("products")).filter(F.size("products") >= MIN_PRODUCTS))
    rows = orders.select("order_id", F.explode("products").alias("product_id"))
    often = rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_orders)
    baskets = (rows.join(often, "product_id").groupBy("order_id")
               .agg(F.sort_array(F.collect_list(F.struct("n", "product_id"))).alias("products"))
               .filter(F.size("products") >= MIN_PRODUCTS).groupBy("products").agg(F.count(F.lit(1)).alias("count")))
    baskets = checkpointed(baskets).withColumn("basket", F.monotonically_increasing_id())
    pairs = shared_pairs(baskets)
    together = pairs.groupBy("rarer", "other").agg(F.sum("count").alias("orders")).filter(F.col("orders") >= min_orders)
    one, two = (F.struct(F.col(a).alias("rarest"), F.col(b).alias("product"))
                for a, b in (("rarer", "other"), ("other", "rarer")))
    groups = (pairs.join(together, ["rarer", "other"], "left_semi")
              .select("basket", "count", F.inline(F.when(F.col("both"), F.array(one, two)).otherwise(F.array(one))))
              .groupBy("basket", "count", "rarest")
              .agg(F.sort_array(F.array_append(F.collect_list("product"), F.col("rarest"))).alias("products"))
              .filter(F.expr(f"size(filter(products, p -> p > rarest)) >= {MIN_PRODUCTS - 1}"))
              .groupBy("rarest", "products").agg(F.sum("count").alias("count")))
    groups = checkpointed(groups.select("rarest.n", "rarest.product_id", "products", "count"))
    enough = groups.groupBy("n", "product_id").agg(F.sum("count").alias("orders")).filter(F.col("orders") >= min_orders)
    # few rows can be much work, so they are spread whatever their size
    groups = groups.join(enough, ["n", "product_id"], "left_semi").repartition(
        shuffle_partitions(order_lines.sparkSession), "n", "product_id")

    def mine(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        orders = [[(p["n"], p["product_id"]) for p in products] for products in group["products"]]
        found = closed_sets(orders, group["count"].tolist(), (key[0], key[1]), min_orders)
        rows = [(sorted(i for _, i in products), n) for products, n in found
                if len(products) >= MIN_PRODUCTS and n >= min_orders]
        return pd.DataFrame(rows, columns=["products", "orders"])

    return groups.groupBy("n", "product_id").applyInPandas(mine, "products array<bigint>, orders bigint")


def frequent_product_sets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frequent_product_sets(tables.order_lines(spark, tables_dir))
