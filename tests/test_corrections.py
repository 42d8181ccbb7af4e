"""Traced returns and product sets equal plain calculations.  All made-up rows are small."""

import datetime as dt
import random
from collections import Counter, defaultdict

from orderlake import schemas
from orderlake.plans.corrections import returns_to_purchases, returns_to_purchases_job
from orderlake.plans.product_sets import frequent_product_sets, frequent_product_sets_job, shared_pairs
from orderlake.sources import tables
from tests.brute_force import parse_day

T = dt.datetime(2024, 1, 1)


def traced_unit_by_unit(rows):
    events = defaultdict(list)
    for r in {repr(tuple(r)): r for r in rows}.values():
        day = parse_day(r[5]) if r[5] is not None else None
        if None not in (r[1], r[2], r[3], day):
            events[r[1], r[2]].append((day, r[3] < 0, abs(r[3])))
    out = Counter()
    for key, units in events.items():
        stack = []
        for day, returned, n in sorted(units):
            for _ in range(n):
                if returned:
                    out[(*key, day, stack.pop() if stack else None)] += 1
                else:
                    stack.append(day)
    return out


def test_returns_undo_the_latest_open_purchase(spark, data_root):
    draw = random.Random(1)
    rows = [(n, draw.choice([1, 2, None]), draw.choice([1, 2]), draw.choice([-3, -1, 1, 2, 0, None]), 1.0,
             f"1/{draw.randrange(1, 29)}/2024", "f", T) for n in range(300)]
    got = returns_to_purchases(spark.createDataFrame(rows + rows[:50], schemas.ORDER_LINES)).collect()
    assert {tuple(r)[:4]: r.units for r in got} == traced_unit_by_unit(rows)
    assert len(got) == len({tuple(r)[:4] for r in got})
    folder = f"{data_root}/odd"
    got = returns_to_purchases_job(spark, folder).collect()
    assert {tuple(r)[:4]: r.units for r in got} == traced_unit_by_unit(tables.order_lines(spark, folder).collect())


def sets_by_intersection(pairs, min_orders=2):
    """All intersections of orders: each is the largest set of the orders that hold it."""
    orders = defaultdict(set)
    for order, product in pairs:
        if product is not None:
            orders[order].add(product)
    orders = [frozenset(o) for o in orders.values()]
    holders = defaultdict(list)
    for o in orders:
        for p in o:
            holders[p].append(o)
    found, todo = set(orders), list(set(orders))
    while todo:
        one = todo.pop()
        for other in {o for p in one for o in holders[p]}:
            both = one & other
            if len(both) >= 3 and both not in found:
                found.add(both)
                todo.append(both)
    count = {s: sum(s <= o for o in holders[next(iter(s))]) for s in found if len(s) >= 3}
    return {(tuple(sorted(s)), n) for s, n in count.items() if n >= min_orders}


def test_product_sets_equal_all_intersections(spark, data_root):
    draw = random.Random(2)
    pairs = [(o, draw.choice([None, *range(9), 3, 3, 4, 5])) for o in range(60) for _ in range(draw.randrange(12))]
    pairs += [(100 + o, p) for o in range(40) for p in (1, 2, 3)]         # many equal orders
    pairs += [(200 + o, p) for o in range(2) for p in range(50, 90)]      # a large set, held twice
    lines = spark.createDataFrame([(o, 1, p, 1, 1.0, None, "f", T) for o, p in pairs + pairs[:99]], schemas.ORDER_LINES)
    for least in (2, 5):
        got = frequent_product_sets(lines, least).collect()
        assert sorted((tuple(r.products), r.orders) for r in got) == sorted(sets_by_intersection(pairs, least))
    rows = tables.order_lines(spark, f"{data_root}/sf0.01").select("order_id", "product_id").collect()
    got = frequent_product_sets_job(spark, f"{data_root}/sf0.01").collect()
    assert sorted((tuple(r.products), r.orders) for r in got) == sorted(sets_by_intersection(rows))


def test_product_pairs_of_an_order_are_made_once(spark):
    baskets = spark.createDataFrame([(0, 2, [(1, 8), (2, 5), (2, 6), (4, 1)]), (1, 1, [(2, 5), (2, 6), (4, 1)])],
                                    "basket long, count long, products array<struct<n: long, product_id: long>>")
    got = [(r.basket, r.rarer.product_id, r.other.product_id, r.both) for r in shared_pairs(baskets).collect()]
    assert sorted(got) == [(0, 5, 1, False), (0, 5, 6, False), (0, 8, 1, False), (0, 8, 5, True), (0, 8, 6, False),
                           (1, 5, 1, False), (1, 5, 6, False)]


def test_product_sets_ignore_missing_ids_and_repeated_lines(spark):
    pairs = [(o, p) for o in (1, 2) for p in (7, 8, 9, None)] * 2 + [(None, p) for p in (7, 8, 9)] + [(3, None), (4, 7)]
    lines = spark.createDataFrame([(o, 1, p, 1, 1.0, None, "f", T) for o, p in pairs], schemas.ORDER_LINES)
    assert [tuple(r) for r in frequent_product_sets(lines).collect()] == [([7, 8, 9], 2)]
    assert frequent_product_sets(lines.limit(0)).isEmpty()
