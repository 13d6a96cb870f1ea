"""Near-duplicate vectors by product quantisation.

Unit vectors go into coarse inverted lists, and what the list's centre leaves
over is coded by subspace.  A vector visits its own list and every list whose
border lies within half the reach of a neighbour.  Of two neighbours in
different lists at least one is that near to the border between them, so every
pair meets.  There, distances to all members come from a table look-up per
subspace, and each member within reach, given the error of its own code, has
its exact cosine computed in double precision.

Centres and codes are fitted on a bounded sample of each dimension; every vector
is indexed, among those of its own dimension.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censoflow.llm.common import components, map_groups, numbered, sampled, saved
from censoflow.llm.words import local_roots

COSINE = 0.93
SAMPLE = 20_000  # vectors that centres and codes are fitted on
LISTS = 1024  # at most
LIST_SIZE = 512  # vectors in a list, as long as there are fewer lists than that
SUBSPACES, CODES = 8, 64
BLOCK = 1024  # vectors of a list compared in one group


def _centres(points: np.ndarray, n: int, rounds: int = 10) -> np.ndarray:
    """k-means centres, from a seeded start."""
    centres = points[np.random.default_rng(5).permutation(len(points))[:n]]
    for _ in range(rounds):
        near = (points @ centres.T - (centres**2).sum(1) / 2).argmax(1)
        count = np.bincount(near, minlength=len(centres))
        order = np.argsort(near, kind="stable")
        used = count > 0
        centres = centres.copy()
        centres[used] = np.add.reduceat(points[order], (np.cumsum(count) - count)[used]) / count[used, None]
    return centres


class Index:
    """Coarse centres, and codes of what is left in each subspace."""

    def __init__(self, sample: np.ndarray, lists: int, first: int = 0) -> None:
        self.first = first  # number of the first list
        self.centres = _centres(sample, lists)
        rest = sample - self.centres[self.nearest(sample)]
        self.cuts = np.linspace(0, sample.shape[1], min(SUBSPACES, sample.shape[1]) + 1).astype(int)
        self.codes = [_centres(rest[:, a:b], CODES) for a, b in zip(self.cuts, self.cuts[1:])]

    def nearest(self, x: np.ndarray) -> np.ndarray:
        return (x @ self.centres.T - (self.centres**2).sum(1) / 2).argmax(1)

    def visits(self, x: np.ndarray, own: np.ndarray, reach: float) -> np.ndarray:
        """Whether each vector visits each list.

        The step between two neighbours, of length ``reach`` at most, crosses
        the border between their lists, so one of them is within half of it."""
        norms = (self.centres**2).sum(1)
        apart = np.sqrt(np.maximum(0, norms[:, None] + norms - 2 * self.centres @ self.centres.T))
        lead = x @ self.centres.T - norms / 2
        lead = lead[np.arange(len(x)), own][:, None] - lead
        return (lead <= reach / 2 * apart[own] + 1e-9) | (np.arange(len(norms)) == own[:, None])

    def encode(self, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes by subspace, and the length of the error they make."""
        codes, error = [], np.zeros(len(rest))
        for a, b, centres in zip(self.cuts, self.cuts[1:], self.codes):
            part = rest[:, a:b]
            code = (part @ centres.T - (centres**2).sum(1) / 2).argmax(1)
            error += ((part - centres[code]) ** 2).sum(1)
            codes.append(code)
        return np.stack(codes, 1), np.sqrt(error)

    def near(self, visitors: np.ndarray, codes: np.ndarray, error: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs that may lie within reach, by table look-up."""
        squares = np.zeros((len(visitors), len(codes)))
        for s, (a, b, centres) in enumerate(zip(self.cuts, self.cuts[1:], self.codes)):
            table = ((visitors[:, None, a:b] - centres) ** 2).sum(2)
            squares += table[:, codes[:, s]]
        return np.nonzero(squares <= (reach + error + 1e-6) ** 2)


def _units(column) -> np.ndarray:
    flat = np.array(column.combine_chunks().flatten() if isinstance(column, pa.ChunkedArray) else column.flatten(), np.float64)
    x = flat.reshape(len(column), -1)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _visit(indexes: dict[int, Index], reach: float):
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                some = batch.slice(at, 4096)
                sizes = pc.list_value_length(some.column("vector"))
                for size in pc.unique(sizes).to_pylist():
                    part, index = some.filter(pc.equal(sizes, size)), indexes[size]
                    x = _units(part.column("vector"))
                    own = index.nearest(x)
                    row, place = np.nonzero(index.visits(x, own, reach))
                    member, ends = own[row] == place, np.searchsorted(row, np.arange(len(x) + 1))
                    # A member knows the lists that it visits, a visitor the one that it comes from.
                    known = [place[ends[r] : ends[r + 1]] if here else own[r : r + 1] for r, here in zip(row, member)]
                    lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, known)]), pa.int32()), pa.array(index.first + np.concatenate(known)))
                    yield pa.RecordBatch.from_arrays([part.column("_row").take(pa.array(row)), part.column("label").take(pa.array(row)), pa.array(index.first + place), pa.array(member), lists], ["_row", "label", "list", "member", "lists"])

    return run


def _compare(indexes: dict[int, Index], threshold: float, reach: float):
    """Links between the visitors and the members of lists."""

    def run(table: pa.Table) -> pa.Table:
        keys = [np.array(table.column(k)) for k in ("label", "list", "left", "right")]
        cuts = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], 0)) + 1
        row, copies, member, query = (table.column(k).to_numpy() for k in ("_row", "copies", "is_member", "is_visitor"))
        own, vectors, out = table.column("member").to_numpy(), table.column("vector"), []
        count = pc.list_value_length(table.column("lists")).to_numpy()
        lists, begin = pc.list_flatten(table.column("lists")).to_numpy(), np.cumsum(count) - count
        span = lists.max(initial=0) + 1
        visited = np.repeat(np.arange(len(row)), count) * span + lists
        for a, b in zip([0, *cuts], [*cuts, len(row)]):
            if a == b:
                continue
            x = _units(vectors.slice(a, b - a))
            index = indexes[x.shape[1]]
            members, visitors = np.flatnonzero(member[a:b]), np.flatnonzero(query[a:b])
            centre = index.centres[keys[1][a] - index.first]
            codes, error = index.encode(x[members] - centre)
            for at in range(0, len(visitors), 256):
                some = visitors[at : at + 256]
                i, j = index.near(x[some] - centre, codes, error, reach)
                i, j = some[i], members[j]
                once = ~own[a + i] | (row[a + i] < row[a + j])  # two members meet both ways
                i, j = i[once], j[once]
                same = np.concatenate([np.einsum("ij,ij->i", x[i[k : k + 65536]], x[j[k : k + 65536]]) for k in range(0, len(i), 65536)] or [np.zeros(0)])
                i, j = a + i[same >= threshold], a + j[same >= threshold]
                # Neighbours that visit each other's lists count in the later one.
                home = lists[begin[i]]
                back = j * span + home
                once = own[i] | (home < keys[1][i]) | (visited[np.minimum(np.searchsorted(visited, back), len(visited) - 1)] != back)
                i, j = i[once], j[once]
                ends, others = np.concatenate([i, j]), np.concatenate([j, i])
                nodes, place = np.unique(row[ends], return_inverse=True)
                root = local_roots(len(nodes), place[: len(i)], place[len(i) :])
                out.append((nodes, np.bincount(place, copies[others], len(nodes)), nodes[root]))
        return pa.table({k: np.concatenate(v).astype(np.int64) for k, v in zip(("_row", "links", "first"), zip(*out))})

    return run


def similar_vectors(vectors: DataFrame, threshold: float = COSINE, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """One row per row of ``vectors``, with all its columns in the struct ``doc``:

    ``n_links``: other rows with the same label and a cosine of at least
    ``threshold``; ``component_id``: the smallest id reachable by links (null
    ids come last); ``kept``: one row of each component.  Rows without a label,
    and vectors that are null, zero or not finite, link with nothing; vectors of
    different dimensions never link.  Equal vectors are compared once."""
    rows = numbered(vectors.select(F.struct(*[vectors[c] for c in vectors.columns]).alias("doc")))
    field = lambda name: F.col("doc").getField(name)
    usable = rows.select("_row", field(vector_column).cast("array<double>").alias("vector"), field(label_column).alias("label")).where("label IS NOT NULL AND size(vector) > 0")
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    usable = usable.where(F.forall("vector", finite) & F.exists("vector", lambda v: v != 0))
    own = rows.select("_row", F.col("_row").alias("root"), F.lit(0).cast("long").alias("n_links"))
    first = saved(usable.groupBy("label", "vector").agg(F.min("_row").alias("_row"), F.count("*").alias("copies")))
    indexes, lists = {}, 0
    for size, count in first.groupBy(F.size("vector")).count().collect():
        sample = sampled(first.where(F.size("vector") == size), "_row", SAMPLE, count).select("vector").toArrow()
        indexes[size] = Index(_units(sample.column("vector")), int(min(LISTS, max(1, count // LIST_SIZE))), lists)
        lists += len(indexes[size].centres)
    if indexes:
        reach = float(np.sqrt(max(0.0, 2 - 2 * threshold)))
        visits = saved(first.select("_row", "label", "vector").mapInArrow(_visit(indexes, reach), f"_row long, label {first.schema['label'].dataType.simpleString()}, list long, member boolean, lists array<long>"))
        size = visits.groupBy("label", "list").agg(*(F.greatest(F.lit(1), F.ceil(n / BLOCK)).cast("int").alias(k) for k, n in (("lefts", F.count_if("member")), ("rights", F.count("*")))))
        dealt = visits.join(saved(size), ["label", "list"])
        # Each member meets each visitor in one cell of a grid over the list.
        cells = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
        place = lambda n: F.pmod(F.xxhash64("_row"), n).cast("int")
        as_member = F.transform(cells("rights"), lambda r: F.struct(place("lefts").alias("left"), r.alias("right"), F.lit(True).alias("is_member"), (r == place("rights")).alias("is_visitor")))
        as_visitor = F.transform(cells("lefts"), lambda l: F.struct(l.alias("left"), place("rights").alias("right"), F.lit(False).alias("is_member"), F.lit(True).alias("is_visitor")))
        as_visitor = F.when(F.col("member"), F.filter(as_visitor, lambda c: c["left"] != place("lefts"))).otherwise(as_visitor)
        grid = dealt.select("_row", "label", "list", "member", "lists", F.explode(F.when(F.col("member"), F.concat(as_member, as_visitor)).otherwise(as_visitor)).alias("cell"))
        grid = grid.select("_row", "label", "list", "member", "lists", "cell.*").join(first.select("_row", "vector", "copies"), "_row")
        links = saved(map_groups(grid, ["label", "list", "left", "right"], _compare(indexes, threshold, reach), "_row long, links long, first long"))
        roots = components(links.select(F.col("_row").alias("a"), F.col("first").alias("b"))).withColumnRenamed("node", "_row")
        found = first.join(links.groupBy("_row").agg(F.sum("links").alias("links")), "_row", "left").join(roots, "_row", "left")
        found = saved(found.select("label", "vector", F.coalesce("root", "_row").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
        linked = usable.join(found, ["label", "vector"]).select("_row", "root", "n_links")
        own = saved(linked.unionByName(own.join(linked, "_row", "left_anti")))
    id_ = field(id_column)
    rows = rows.join(own, "_row")
    least = saved(rows.groupBy("root").agg(F.min(F.struct(id_.isNull().alias("none"), id_.alias("id"), "_row")).alias("least")))
    return rows.join(least, "root").select("doc", "n_links", F.col("least.id").alias("component_id"), (F.col("least._row") == F.col("_row")).alias("kept"))
