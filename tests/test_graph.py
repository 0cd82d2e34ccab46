"""Scheduler graph jobs against brute-force graph walks, cycles included."""

from __future__ import annotations

import os
from collections import deque

from hypothesis import given, settings
from hypothesis import strategies as hs

from loadstar.operators import graph as gr
from loadstar.sources.warehouse import read_table


def brute_descendants(edges):
    children = {}
    for p, c in edges:
        children.setdefault(p, set()).add(c)
    out = {}
    for start in children:
        dist, queue = {}, deque([(c, 1) for c in children[start]])
        while queue:
            node, d = queue.popleft()
            if node in dist:
                continue
            dist[node] = d
            queue.extend((c, d + 1) for c in children.get(node, ()))
        for node, d in dist.items():
            out[(start, node)] = d
    return out


def brute_levels(edges, jobs):
    reach = brute_descendants(edges)
    nodes = set(jobs) | {p for p, _ in edges} | {c for _, c in edges}
    cyclic = {a for (a, b) in reach if a == b}
    tainted = cyclic | {b for (a, b) in reach if a in cyclic}
    parents = {}
    for p, c in set(edges):
        parents.setdefault(c, set()).add(p)
    memo = {}

    def longest(n):
        if n not in memo:
            memo[n] = max((longest(p) + 1 for p in parents.get(n, ())), default=0)
        return memo[n]

    return {n: (None if n in tainted else longest(n), sum(1 for (a, b) in reach if b == n)) for n in nodes}


def graph_lines(spark, edges, jobs=()):
    lines = [f"link,{p},{c}" for p, c in edges] + [f"node,{j},fresh,idle" for j in jobs] + ["", "link,a,b"]
    return spark.createDataFrame([(x,) for x in lines], "line string")


@settings(max_examples=5, deadline=None)
@given(hs.lists(hs.tuples(hs.sampled_from("abcdefg"), hs.sampled_from("abcdefg")), max_size=14))
def test_descendants_and_levels_match_brute_force(spark, edges):
    lines = graph_lines(spark, edges, ["h-x-1"])
    links = gr.edges(lines)
    all_edges = {tuple(r) for r in links.collect()}
    reach = gr.descendants(links)
    got = {(r["job"], r["descendant"]): r["hops"] for r in reach.collect()}
    assert got == brute_descendants(all_edges)
    levels = {r["job"]: (r["level"], r["upstream"]) for r in gr.levels(links, gr.node_jobs(lines), reach).collect()}
    assert levels == brute_levels(all_edges, ["h-x-1"])


def test_deep_chain_on_stored_graph(spark, data_dir):
    lines = read_table(spark, os.path.join(data_dir, "sf0.001"), "scheduler_graph")
    links = gr.edges(lines)
    all_edges = {tuple(r) for r in links.collect()}
    jobs = [r["job"] for r in gr.node_jobs(lines).collect()]
    reach = gr.descendants(links)
    assert {(r["job"], r["descendant"]): r["hops"] for r in reach.collect()} == brute_descendants(all_edges)
    levels = {r["job"]: (r["level"], r["upstream"]) for r in gr.levels(links, gr.node_jobs(lines), reach).collect()}
    assert levels == brute_levels(all_edges, jobs)


def test_names_roots_and_inversion(spark):
    lines = graph_lines(spark, [("a", "b"), ("a", "c"), ("b", "d"), ("c", "d")],
                        ["p-expr-daily-1", "p-expr", "ka1-x-y", "kb-x-y", "q-m-_10-v2"])
    assert sorted(r["job"] for r in gr.roots(gr.edges(lines)).collect()) == ["a"]
    inv = {r["child"]: (r["parents"], r["n_parents"]) for r in gr.invert_adjacency(gr.edges(lines)).collect()}
    assert inv == {"b": (["a"], 1), "c": (["a"], 1), "d": (["b", "c"], 2)}
    names = sorted(tuple(r) for r in gr.name_hierarchy(gr.node_jobs(lines)).collect())
    assert names == [("ka1", "x", "y"), ("kb", "x", "y"), ("p", "expr", "daily-1"), ("q", "m", "_10-v2")]
    assert sorted(r["job"] for r in gr.jobs_with_prefix(lines, "ka").collect()) == ["ka1-x-y"]
