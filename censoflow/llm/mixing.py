"""Mixing documents to token quotas of their sources, as a min-cost flow.

A document may belong to several sources.  Documents are summed by membership
pattern, and a flow sends token capacity from the patterns to the sources'
quotas.  Taking a pattern once more costs more than the time before (convex
costs), so nothing is repeated before everything useful has been taken once.
Documents are then picked in a seeded order until each pattern has given what
its flow says.

Only sums reach the driver: one row for each pattern and, while documents are
picked, at most ``FAN`` sums for each pattern.
"""

from __future__ import annotations

from collections import defaultdict, deque

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAN = 1024
FEW = 200  # documents among which the last gap is filled exactly
HASH_BITS = 60


def quotas_by_weight(sizes: dict, weights: list[float], total: float, most: float) -> dict:
    """Share ``total`` among the sources by weight, dealt in code-point order
    with null last.  A quota stops at ``most`` times the source's size; the
    excess is shared again among the others."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    quota, open_ = {}, set(order)
    while open_:
        unit = max(0.0, total - sum(quota.values())) / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > most * sizes[s]}
        quota |= {s: most * sizes[s] if full else unit * weight[s] for s in full or open_}
        open_ -= full or open_
    return {s: float(quota[s]) for s in order}


def route(capacity: dict[tuple, int], quota: dict, repeats: int) -> dict[tuple, int]:
    """Tokens to take from each pattern: the cheapest flow that fills the
    quotas as far as the patterns allow.  The n-th pass over a pattern costs n."""
    edges: list[list] = []  # from, to, capacity left, cost; the reverse edge follows each
    leaving = defaultdict(list)

    def edge(a, b, room: int, cost: int) -> None:
        for x, y, r, c in ((a, b, room, cost), (b, a, 0, -cost)):
            leaving[x].append(len(edges))
            edges.append([x, y, r, c])

    for pattern, size in capacity.items():
        for n in range(repeats):
            edge("from", ("pattern", pattern), size, n + 1)
        for source in set(pattern):
            edge(("pattern", pattern), ("source", source), size * repeats, 0)
    for source, tokens in quota.items():
        edge(("source", source), "to", round(tokens), 0)
    while True:
        cost, by, queue = {"from": 0}, {}, deque(["from"])
        while queue:
            node = queue.popleft()
            for i in leaving[node]:
                _, to, room, price = edges[i]
                if room > 0 and cost[node] + price < cost.get(to, float("inf")):
                    cost[to], by[to] = cost[node] + price, i
                    queue.append(to)
        if "to" not in by:
            break
        path, node = [], "to"
        while node != "from":
            path.append(by[node])
            node = edges[by[node]][0]
        room = min(edges[i][2] for i in path)
        for i in path:
            edges[i][2] -= room
            edges[i ^ 1][2] += room
    taken = defaultdict(int)
    for i in leaving["from"]:
        taken[edges[i][1][1]] += edges[i ^ 1][2]
    return dict(taken)


def fill(gap: int, sizes: list[int]) -> list[int]:
    """Indexes of the sizes whose sum comes nearest to ``gap`` from below."""
    reach = [1]  # bit n: a sum of n can be made
    for size in sizes:
        reach.append(reach[-1] | (reach[-1] << size & (1 << gap + 1) - 1))
    at, chosen = reach[-1].bit_length() - 1, []
    for i in range(len(sizes) - 1, -1, -1):
        if not reach[i] >> at & 1:
            chosen.append(i)
            at -= sizes[i]
    return chosen


def _pick(sized: DataFrame, wanted: dict[tuple, int]) -> list[tuple]:
    """For each pattern: all documents with a hash below a cut and a few more,
    which together hold about ``wanted`` tokens: (pattern, cut, hashes)."""
    picked = []
    low, width, gap = {p: 0 for p in wanted}, 1 << HASH_BITS, dict(wanted)
    while gap:
        width //= FAN
        ranges = sized.sparkSession.createDataFrame([(list(p), low[p]) for p in gap], "pattern array<string>, low long")
        inside = sized.join(F.broadcast(ranges), "pattern").where(F.col("hash").between(F.col("low"), F.col("low") + width * FAN - 1))
        slots = defaultdict(list)
        for r in inside.groupBy("pattern", F.expr(f"(hash - low) div {width}").alias("slot")).agg(F.sum("size"), F.count("*")).collect():
            slots[tuple(r[0])].append(tuple(r)[1:])
        last = {}
        for pattern in list(gap):
            rows = sorted(slots[pattern])
            while rows and rows[0][1] <= gap[pattern]:
                gap[pattern] -= rows.pop(0)[1]
            start = low[pattern] + (rows[0][0] if rows else FAN) * width
            if rows and rows[0][2] > FEW and width > 1:
                low[pattern] = start
                continue
            count, end = 0, start
            for slot, _, n in rows:
                if count and count + n > FEW:
                    break
                count, end = count + n, low[pattern] + (slot + 1) * width
            last[pattern] = (start, end, gap.pop(pattern))
        if last:
            ends = sized.sparkSession.createDataFrame([(list(p), a, b) for p, (a, b, _) in last.items()], "pattern array<string>, start long, end long")
            near = defaultdict(list)
            for r in sized.join(F.broadcast(ends), "pattern").where("hash >= start AND hash < end").groupBy("pattern", "hash").agg(F.sum("size")).collect():
                near[tuple(r[0])].append((r[1], r[2]))
            for pattern, (start, _, left) in last.items():
                few = sorted(near[pattern])
                picked.append((list(pattern), start, [few[i][0] for i in fill(left, [s for _, s in few])]))
    return picked


def seeded_hash(key: Column, seed: int) -> Column:
    """A place in the seeded order; rows with the same key share it."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 64 - HASH_BITS)


def _pattern(sources: str) -> Column:
    return F.array_sort(F.array_distinct(F.coalesce(F.col(sources), F.array().cast("array<string>"))))


def plan(docs: DataFrame, quota: dict, most: int) -> DataFrame:
    """How to take documents so that each source gives about its quota and no
    document is taken more than ``most`` times: one row for each pattern.

    ``docs`` has ``sources`` (an array of names; null is a source too),
    ``size`` in tokens (null: 0) and ``hash``, the place in the seeded order.
    It is read several times, so save it first if it is costly."""
    sized = docs.select(_pattern("sources").alias("pattern"), F.coalesce("size", F.lit(0)).cast("long").alias("size"), "hash")
    capacity = {tuple(r[0]): r[1] for r in sized.groupBy("pattern").agg(F.sum("size")).collect()}
    tokens = route(capacity, quota, most)
    passes = {p: divmod(tokens.get(p, 0), size) if size else (0, 0) for p, size in capacity.items()}
    picked = {tuple(p): (cut, more) for p, cut, more in _pick(sized, {p: rest for p, (_, rest) in passes.items() if rest})}
    rows = [(list(p), whole, *picked.get(p, (0, []))) for p, (whole, _) in passes.items()]
    return docs.sparkSession.createDataFrame(rows, "pattern array<string>, passes int, cut long, more array<long>")


def take(docs: DataFrame, chosen: DataFrame, sources: str = "sources", hash_: str = "hash") -> DataFrame:
    """``docs`` with ``repeats``: how often the mix takes each row.  Rows
    without a source, or whose sources have no quota, are not taken."""
    chosen = chosen.select(F.struct("*").alias("_chosen"))
    extra = (F.col(hash_) < F.col("_chosen.cut")) | F.array_contains("_chosen.more", F.col(hash_))
    joined = docs.join(F.broadcast(chosen), _pattern(sources) == F.col("_chosen.pattern"), "left")
    return joined.withColumn("repeats", F.coalesce(F.col("_chosen.passes") + extra.cast("int"), F.lit(0))).drop("_chosen")
