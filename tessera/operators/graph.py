"""Citation-graph operators over an edge DataFrame ``(src, dst)`` where ``src`` cites ``dst``.

Design notes for skewed graphs (a few papers are cited by a large share of all edges):

* Degrees, neighbour counts and path counts are aggregated in two explicit steps, first per
  ``(vertex, other)`` and then per vertex, so each step combines partially inside tasks.
* Two-hop path counts join pre-aggregated in-degrees to the edges instead of enumerating paths.
* Triangles are counted per edge by intersecting out-neighbour lists of a degree-ordered
  orientation (each edge points to the endpoint of higher ``(degree, id)``). A vertex then has at
  most ``sqrt(2m)`` out-neighbours, so the lists are bounded and hubs never form one huge group
  (Suri and Vassilvitskii, "Counting Triangles and the Curse of the Last Reducer", WWW 2011).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.combine import side_by_side
from tessera.operators.ranking import top_k
from tessera.session import hand_over


def edges_from(citations: DataFrame) -> DataFrame:
    """Edge rows: citations rows with a destination (a null ``dst`` is a short input line)."""
    return citations.where(F.col("dst").isNotNull()).select("src", "dst")


def non_loop(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("src") != F.col("dst"))


def distinct_edges(edges: DataFrame) -> DataFrame:
    """Distinct non-loop directed edges."""
    return non_loop(edges).distinct()


def vertices(edges: DataFrame) -> DataFrame:
    """``vertex``: every endpoint of an edge row, self-loops included."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("vertex"))
    return ends.distinct()


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """``(src, neighbors)``: sorted distinct out-neighbours, self-loops excluded."""
    return distinct_edges(edges).groupBy("src").agg(F.sort_array(F.collect_list("dst")).alias("neighbors"))


def _incidences(edges: DataFrame) -> DataFrame:
    """Each non-loop edge row seen from both endpoints: ``(vertex, other, i, o)``."""
    rows = non_loop(edges)
    tagged = F.array(
        F.struct(F.col("dst").alias("vertex"), F.col("src").alias("other"), F.lit(1).alias("i"), F.lit(0).alias("o")),
        F.struct(F.col("src").alias("vertex"), F.col("dst").alias("other"), F.lit(0).alias("i"), F.lit(1).alias("o")),
    )
    return rows.select(F.inline(tagged))


def _neighbour_counts(edges: DataFrame) -> DataFrame:
    """``(vertex, other, i, o)``: rows ``other -> vertex`` and ``vertex -> other`` per neighbour."""
    return _incidences(edges).groupBy("vertex", "other").agg(
        F.sum("i").cast("bigint").alias("i"), F.sum("o").cast("bigint").alias("o"))


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """``(vertex, in_degree, out_degree, n_neighbors)``; repeated edges count in the degrees."""
    per_nbr = _neighbour_counts(edges)
    return per_nbr.groupBy("vertex").agg(
        F.sum("i").cast("bigint").alias("in_degree"),
        F.sum("o").cast("bigint").alias("out_degree"),
        F.count(F.lit(1)).cast("bigint").alias("n_neighbors"),
    )


def in_degree_histogram(edges: DataFrame) -> DataFrame:
    """``(in_degree, n_papers)``: how many cited papers have each in-degree (non-loop edge rows).

    Two aggregations, each combining partially: per cited paper, then per degree value. The
    tail of this distribution tells how skewed joins on the cited paper will be.
    """
    deg = non_loop(edges).groupBy("dst").agg(F.count(F.lit(1)).alias("in_degree"))
    return deg.groupBy(F.col("in_degree").cast("bigint").alias("in_degree")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_papers"))


def _reversed(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def reciprocal_edges(edges: DataFrame) -> DataFrame:
    """Distinct non-loop edges whose reverse edge exists."""
    d = distinct_edges(edges)
    return d.join(_reversed(d), ["src", "dst"], "left_semi")


def prune_reciprocal_edges(edges: DataFrame) -> DataFrame:
    """Distinct non-loop edges without a reverse edge (mutual pairs dropped both ways)."""
    d = distinct_edges(edges)
    return d.join(_reversed(d), ["src", "dst"], "left_anti")


def top_out_degree(edges: DataFrame, k: int = 10) -> DataFrame:
    """``(pos, vertex, n)``: the ``k`` vertices with most distinct out-neighbours."""
    n = distinct_edges(edges).groupBy(F.col("src").alias("vertex")).agg(F.count(F.lit(1)).alias("n"))
    return top_k(n, [F.desc("n"), F.asc("vertex")], k).select("pos", "vertex", "n")


def two_hop_path_count(edges: DataFrame) -> DataFrame:
    """``(vertex, n_paths)``: paths ``x -> m -> vertex`` counted with edge multiplicity.

    ``n_paths(v) = sum of in_degree(m)`` over edge rows ``m -> v``: in-degrees are aggregated
    first and joined to the (pre-aggregated) edges, so no path is materialised.
    """
    rows = non_loop(edges)
    mult = rows.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("c"))
    # Stored first, so that Spark can split the references of a paper with very many of them.
    indeg = hand_over(rows.groupBy(F.col("dst").alias("m")).agg(F.count(F.lit(1)).alias("in_m")), "in-degrees")
    paths = mult.join(indeg, mult["src"] == indeg["m"])
    return paths.groupBy(F.col("dst").alias("vertex")).agg((F.sum(F.col("c") * F.col("in_m"))).cast("bigint").alias("n_paths"))


def citers_within_two_hops(edges: DataFrame, cited: DataFrame | None = None) -> DataFrame:
    """``(vertex, n_citers)``: distinct ``x != v`` with ``x -> v`` or ``x -> m -> v``.

    With ``cited``, a table of distinct ``dst``, only these vertices ``v`` are counted.
    """
    d = distinct_edges(edges)
    last = d if cited is None else d.join(cited, "dst", "left_semi").select("src", "dst")
    a, b = d.alias("a"), last.alias("b")
    two = a.join(b, F.col("a.dst") == F.col("b.src")).select(F.col("a.src").alias("x"), F.col("b.dst").alias("v"))
    two = two.where(F.col("x") != F.col("v"))
    one = last.select(F.col("src").alias("x"), F.col("dst").alias("v"))
    pairs = one.unionByName(two).distinct()
    return pairs.groupBy(F.col("v").alias("vertex")).agg(F.count(F.lit(1)).cast("bigint").alias("n_citers"))


def citation_significance(edges: DataFrame, k: int = 10) -> DataFrame:
    """``(pos, vertex, n_citers)``: the ``k`` vertices cited by most papers within two hops.

    Degrees bound the number of citers from both sides: it is at most the in-degree of the vertex plus those of its
    citers, and at least the larger of its in-degree and one less than that of any citer. Two-hop pairs are only listed
    for vertices whose upper bound reaches the ``k``-th best lower bound; no other can be in the result.
    """
    d = hand_over(distinct_edges(edges), "citations")
    indegree = hand_over(d.groupBy(F.col("dst").alias("src")).agg(F.count(F.lit(1)).alias("n")), "in-degrees")
    n = F.coalesce("n", F.lit(0))
    direct = F.count(F.lit(1))
    bounds = hand_over(d.join(indegree, "src", "left").groupBy("dst").agg(
        (direct + F.sum(n)).alias("most"), F.greatest(direct, F.max(n) - 1).alias("least")), "bounds")
    needed = bounds.orderBy(F.desc("least")).limit(k).agg(F.min("least")).first()[0] or 0
    c = citers_within_two_hops(d, bounds.where(F.col("most") >= needed).select("dst"))
    return top_k(c, [F.desc("n_citers"), F.asc("vertex")], k).select("pos", "vertex", "n_citers")


def inlink_pair_score(edges: DataFrame) -> DataFrame:
    """One row ``score_sum``: the per-vertex ordered in-neighbour pair score, summed.

    For vertex ``v`` and neighbour ``u``: ``w = i*(i+o)`` with ``i`` rows ``u -> v`` and ``o`` rows
    ``v -> u``. With ``S = sum w``, ``Q = sum w^2`` and ``d`` distinct neighbours the score is
    ``floor(3*(S^2 - Q) / C(d, 3))`` for ``d >= 3``: the closed form of the pair loop, computed in
    38-digit decimals so that hub vertices cannot overflow.
    """
    dec = "decimal(38,0)"
    per_nbr = _neighbour_counts(edges).select(
        "vertex", (F.col("i") * (F.col("i") + F.col("o"))).cast(dec).alias("w"))
    per_v = per_nbr.groupBy("vertex").agg(
        F.sum("w").cast(dec).alias("s"),
        F.sum(F.col("w") * F.col("w")).cast(dec).alias("q"),
        F.count(F.lit(1)).cast(dec).alias("d"),
    )
    d = F.col("d")
    # C(d, 3) is an exact multiple of 1/6 of d(d-1)(d-2), so the decimal quotient is exact.
    per_v = per_v.withColumn("t", ((d * (d - 1) * (d - 2)) / 6).cast(dec))
    score = F.when(d >= 3, F.expr("(3 * (s * s - q)) div t")).otherwise(F.lit(0))
    return per_v.agg(F.coalesce(F.sum(score.cast(dec)), F.lit(0)).cast("bigint").alias("score_sum"))


def undirected_simple(edges: DataFrame) -> DataFrame:
    """``(lo, hi, fwd, bwd)``: one row per undirected non-loop edge, ``lo < hi``.

    ``fwd`` tells whether ``lo -> hi`` occurs, ``bwd`` whether ``hi -> lo`` does.
    """
    rows = non_loop(edges).select(
        F.least("src", "dst").alias("lo"), F.greatest("src", "dst").alias("hi"), (F.col("src") < F.col("dst")).alias("f"))
    return rows.groupBy("lo", "hi").agg(F.max("f").alias("fwd"), F.max(~F.col("f")).alias("bwd"))


def undirected_degrees(und: DataFrame) -> DataFrame:
    """``(vertex, degree)`` in the undirected simple graph."""
    ends = und.select(F.explode(F.array("lo", "hi")).alias("vertex"))
    return ends.groupBy("vertex").agg(F.count(F.lit(1)).cast("bigint").alias("degree"))


def oriented_edges(und: DataFrame) -> DataFrame:
    """``(u, w)``: every undirected edge, pointing to the endpoint of higher ``(degree, id)``.

    The degrees are stored first: adaptive execution can only split a hub's share of the edges if the other side of
    the join is a plain scan and not an aggregate on the same key.
    """
    deg = hand_over(undirected_degrees(und), "degrees")
    dl = deg.select(F.col("vertex").alias("lo"), F.col("degree").alias("dlo"))
    dh = deg.select(F.col("vertex").alias("hi"), F.col("degree").alias("dhi"))
    e = und.select("lo", "hi").join(dl, "lo").join(dh, "hi")
    lo_first = F.struct("dlo", "lo") < F.struct("dhi", "hi")
    return e.select(
        F.when(lo_first, F.col("lo")).otherwise(F.col("hi")).alias("u"),
        F.when(lo_first, F.col("hi")).otherwise(F.col("lo")).alias("w"),
    )


def triangle_closures(und: DataFrame) -> DataFrame:
    """``(u, w, common)`` per oriented edge: the third vertices of the triangles it closes first.

    Every triangle appears exactly once: at its edge between the two lowest-ordered vertices.
    """
    oriented = hand_over(oriented_edges(hand_over(und, "undirected")), "oriented")
    out_lists = hand_over(oriented.groupBy("u").agg(F.collect_list("w").alias("nbrs")), "neighbours")
    lu = out_lists.select(F.col("u"), F.col("nbrs").alias("nu"))
    lw = out_lists.select(F.col("u").alias("w"), F.col("nbrs").alias("nw"))
    # The lists of the many edges that point to a hub are short: it has few neighbours of higher degree.
    joined = oriented.join(lw, "w").join(lu, "u")
    return joined.select("u", "w", F.array_intersect("nu", "nw").alias("common")).where(F.size("common") > 0)


def triangles(edges: DataFrame) -> DataFrame:
    """``(a, b, c)`` with ``a < b < c``: every triangle of the undirected simple graph once."""
    t = triangle_closures(undirected_simple(edges))
    listed = t.select("u", "w", F.explode("common").alias("x"))
    tri = listed.select(F.array_sort(F.array("u", "w", "x")).alias("t"))
    return tri.select(F.col("t")[0].alias("a"), F.col("t")[1].alias("b"), F.col("t")[2].alias("c"))


def triangles_per_vertex(edges: DataFrame) -> DataFrame:
    """``(vertex, n_triangles)`` for every vertex, zero counts kept.

    Each closing edge credits its two endpoints with the number of triangles it closes and each
    third vertex with one; a single generator emits all credits, so the closure table is
    computed once.
    """
    t = triangle_closures(undirected_simple(edges))
    n = F.size("common").cast("bigint")
    credits = F.concat(
        F.array(F.struct(F.col("u").alias("vertex"), n.alias("c")), F.struct(F.col("w").alias("vertex"), n.alias("c"))),
        F.transform("common", lambda x: F.struct(x.alias("vertex"), F.lit(1).cast("bigint").alias("c"))),
    )
    per_v = t.select(F.inline(credits)).groupBy("vertex").agg(F.sum("c").alias("n_triangles"))
    return vertices(edges).join(per_v, "vertex", "left").select(
        "vertex", F.coalesce("n_triangles", F.lit(0)).cast("bigint").alias("n_triangles"))


def triangle_count(edges: DataFrame) -> DataFrame:
    """One row ``n_triangles`` of the undirected simple graph."""
    t = triangle_closures(undirected_simple(edges))
    return t.agg(F.coalesce(F.sum(F.size("common")), F.lit(0)).cast("bigint").alias("n_triangles"))


def triangle_total(edges: DataFrame) -> DataFrame:
    """One row ``(n_vertices, n_triangles)``."""
    nv = vertices(edges).agg(F.count(F.lit(1)).cast("bigint").alias("n_vertices"))
    nt = triangle_count(edges)
    return side_by_side(nv, nt).select("n_vertices", "n_triangles")


def global_clustering(edges: DataFrame) -> DataFrame:
    """One row ``(n_triangles, n_wedges, coefficient)``: 3 * triangles / connected triples.

    Wedges are summed exactly; a graph with more than 2^63 - 1 of them is an error.
    """
    und = undirected_simple(edges)
    deg = undirected_degrees(und)
    nw = deg.agg(F.coalesce(F.expr("sum(CAST(degree AS DECIMAL(19, 0)) * CAST(degree - 1 AS DECIMAL(19, 0))) div 2"), F.lit(0)).cast("bigint").alias("n_wedges"))
    nt = triangle_count(edges)
    both = side_by_side(nt, nw)
    coef = F.when(F.col("n_wedges") > 0, F.lit(3.0) * F.col("n_triangles") / F.col("n_wedges"))
    return both.select("n_triangles", "n_wedges", coef.cast("double").alias("coefficient"))


def local_clustering(edges: DataFrame) -> DataFrame:
    """``(vertex, degree, n_triangles, coefficient)``; coefficient null below degree 2."""
    und = undirected_simple(edges)
    deg = undirected_degrees(und)
    tri = triangles_per_vertex(edges)
    out = tri.join(deg, "vertex", "left").select(
        "vertex", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"), "n_triangles")
    d = F.col("degree").cast("double")
    coef = F.when(d >= 2, F.col("n_triangles") / (d * (d - 1) / 2))
    return out.select("vertex", "degree", "n_triangles", coef.cast("double").alias("coefficient"))


def directed_three_cycles(edges: DataFrame) -> DataFrame:
    """``(a, b, c)``: cycles ``a -> b -> c -> a`` with ``a`` the smallest, each once.

    Every directed 3-cycle is an undirected triangle, so the bounded triangle listing is
    checked for direction instead of joining paths through high-degree vertices.
    """
    und = undirected_simple(edges)
    tri = triangles(edges)

    def flags(x: str, y: str, name: str) -> DataFrame:
        return und.select(F.col("lo").alias(x), F.col("hi").alias(y), F.col("fwd").alias(name + "_f"),
                          F.col("bwd").alias(name + "_b"))

    t = tri.join(flags("a", "b", "ab"), ["a", "b"]).join(flags("b", "c", "bc"), ["b", "c"]).join(flags("a", "c", "ac"), ["a", "c"])
    # a < b < c. Cycle a->b->c->a uses ab fwd, bc fwd, ac bwd; cycle a->c->b->a uses ac fwd, bc bwd, ab bwd.
    first = t.where(F.col("ab_f") & F.col("bc_f") & F.col("ac_b")).select("a", "b", "c")
    second = t.where(F.col("ac_f") & F.col("bc_b") & F.col("ab_b")).select("a", F.col("c").alias("b"), F.col("b").alias("c"))
    return first.unionByName(second)


def vertex_profile(edges: DataFrame) -> DataFrame:
    """Per vertex: degrees, neighbours, two-hop paths and triangles, zeros where absent."""
    v = vertices(edges)
    out = (
        v.join(vertex_degrees(edges), "vertex", "left")
        .join(two_hop_path_count(edges), "vertex", "left")
        .join(triangles_per_vertex(edges), "vertex", "left")
    )
    cols = ["in_degree", "out_degree", "n_neighbors", "n_paths", "n_triangles"]
    return out.select("vertex", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols])
