"""The job scheduler's dependency graph.

The scheduler exports one text line per node (``node,<job>,<status>,<state>``)
or per dependency (``link,<parent>,<child>``). Job names are
``<project>-<category>-<job>``.

Reachability is computed by semi-naive breadth-first expansion: each round
joins only the pairs first reached in the previous round with the edge list,
so every (job, descendant) pair is produced once per incoming edge, never
per pair of ancestors and descendants. Every few rounds the accumulated
result is checkpointed to the shared checkpoint folder, which bounds lineage
(a lost executor costs at most those rounds) and keeps plans small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstar.session import checkpoint_root

NAME_LEVELS = r"^([\p{L}\p{Nd}_]+)-([\p{L}\p{Nd}_]+)-(.+)$"


def node_jobs(lines: DataFrame) -> DataFrame:
    """Job names of node lines."""
    return (lines.where(F.col("line").startswith("node,"))
            .select(F.split_part("line", F.lit(","), F.lit(2)).alias("job")))


def edges(lines: DataFrame) -> DataFrame:
    """Distinct (parent, child) links."""
    return (lines.where(F.col("line").startswith("link,"))
            .select(F.split_part("line", F.lit(","), F.lit(2)).alias("parent"),
                    F.split_part("line", F.lit(","), F.lit(3)).alias("child"))
            .distinct())


def name_hierarchy(jobs: DataFrame) -> DataFrame:
    """Distinct (project, category, job) of three-level names; the job keeps its '-'."""
    named = jobs.where(F.col("job").rlike(NAME_LEVELS))
    return named.select(*[F.regexp_extract("job", NAME_LEVELS, i).alias(n)
                          for i, n in ((1, "project"), (2, "category"), (3, "job"))]).distinct()


def jobs_with_prefix(lines: DataFrame, prefix: str) -> DataFrame:
    """Distinct node jobs whose name starts with ``prefix`` (a pushed-down prefix filter)."""
    return (lines.where(F.col("line").startswith(f"node,{prefix}"))
            .select(F.split_part("line", F.lit(","), F.lit(2)).alias("job")).distinct())


def invert_adjacency(links: DataFrame) -> DataFrame:
    """child → sorted distinct parents and their number."""
    return (links.groupBy("child")
            .agg(F.array_sort(F.collect_set("parent")).alias("parents"))
            .select("child", "parents", F.size("parents").cast("bigint").alias("n_parents")))


def roots(links: DataFrame) -> DataFrame:
    """Jobs that are a parent but nobody's child."""
    return (links.select(F.col("parent").alias("job")).distinct()
            .join(links.select(F.col("child").alias("job")), "job", "left_anti"))


CHECKPOINT_EVERY = 8
JUMP = 4


def walks(links: DataFrame, longest: int) -> list[DataFrame]:
    """Distinct (src, dst) pairs joined by a walk of exactly 1, 2, .., ``longest`` links."""
    e = links.select(F.col("parent").alias("src"), F.col("child").alias("dst"))
    out = [e.distinct().checkpoint(eager=True)]
    for _ in range(1, longest):
        prev = out[-1]
        nxt = (prev.join(e.withColumnRenamed("src", "mid").withColumnRenamed("dst", "_d"),
                         prev["dst"] == F.col("mid"))
               .select("src", F.col("_d").alias("dst")).distinct().checkpoint(eager=True))
        out.append(nxt)
    return out


def descendants(links: DataFrame, jump: int = JUMP) -> DataFrame:
    """(job, descendant, hops): every job reachable by one or more links, fewest hops.

    On a cycle a job is its own descendant. Each round advances ``jump``
    hops: from the pairs at distance exactly k, joining walks of 1..jump
    links gives every pair at distance k+1 .. k+jump (a shortest path's
    prefix is itself shortest), and the least walk length found is the
    distance. The next round starts from the pairs at distance k+jump; when
    there are none, nothing lies further. Each round's pairs are
    checkpointed (a shallow plan for the next round); the accumulated pairs
    are a union of those checkpoints, itself checkpointed every few rounds.
    """
    spark = links.sparkSession
    checkpoint_root(spark)
    w = walks(links, jump)
    reached = None
    for j, wj in enumerate(w, start=1):
        part = wj.select(F.col("src").alias("job"), F.col("dst").alias("descendant"), F.lit(j).alias("hops"))
        reached = part if reached is None else reached.unionByName(part)
    reached = (reached.groupBy("job", "descendant").agg(F.min("hops").alias("hops"))
               .checkpoint(eager=True))
    hops = jump
    frontier = reached.where(F.col("hops") == hops).select("job", "descendant")
    rounds = 1
    while not frontier.isEmpty():
        candidates = None
        for j, wj in enumerate(w, start=1):
            c = (frontier.join(wj, frontier["descendant"] == wj["src"])
                 .select("job", F.col("dst").alias("descendant"), F.lit(hops + j).alias("hops")))
            candidates = c if candidates is None else candidates.unionByName(c)
        step = (candidates.groupBy("job", "descendant").agg(F.min("hops").alias("hops"))
                .join(reached.select("job", "descendant"), ["job", "descendant"], "left_anti")
                .checkpoint(eager=True))
        hops += jump
        rounds += 1
        reached = reached.unionByName(step)
        frontier = step.where(F.col("hops") == hops).select("job", "descendant")
        if rounds % CHECKPOINT_EVERY == 0:
            reached = reached.checkpoint(eager=True)
    return reached.select("job", "descendant", F.col("hops").cast("int").alias("hops"))


def levels(links: DataFrame, jobs: DataFrame, reach: DataFrame | None = None) -> DataFrame:
    """(job, level, upstream) for every job named by a node line or a link.

    ``level`` is the length of the longest chain of links ending at the job
    (0 for a job nobody depends on) and null on or downstream of a cycle;
    ``upstream`` counts the distinct jobs it is reachable from.

    Longest chains are found by stepping from the roots over the acyclic
    part, ``JUMP`` links per round using the walk sets, remembering the
    greatest walk length that reached each job; each step keeps a set of
    jobs, never paths (in an acyclic graph the longest walk is the longest
    path).
    """
    spark = links.sparkSession
    checkpoint_root(spark)
    reach = reach if reach is not None else descendants(links)
    all_jobs = (jobs.select("job").unionByName(links.select(F.col("parent").alias("job")))
                .unionByName(links.select(F.col("child").alias("job"))).distinct())
    on_cycle = reach.where(F.col("job") == F.col("descendant")).select("job").distinct()
    tainted = (reach.join(on_cycle, "job").select(F.col("descendant").alias("job"))
               .unionByName(on_cycle).distinct())
    upstream = reach.groupBy(F.col("descendant").alias("job")).agg(F.count("*").alias("upstream"))
    acyclic = (links.join(tainted.withColumnRenamed("job", "child"), "child", "left_anti")
               .checkpoint(eager=True))
    starts = (all_jobs.join(links.select(F.col("child").alias("job")), "job", "left_anti")
              .join(tainted, "job", "left_anti").checkpoint(eager=True))
    w = walks(acyclic, JUMP)
    seen = starts.withColumn("level", F.lit(0))
    frontier, base = starts, 0
    step_no = 0
    while True:
        step_no += 1
        reached = None
        for j, wj in enumerate(w, start=1):
            r = (frontier.join(wj, frontier["job"] == wj["src"]).select(F.col("dst").alias("job"))
                 .distinct().withColumn("level", F.lit(base + j)))
            reached = r if reached is None else reached.unionByName(r)
        reached = reached.checkpoint(eager=True)
        seen = seen.unionByName(reached)
        base += JUMP
        frontier = reached.where(F.col("level") == base).select("job").checkpoint(eager=True)
        if frontier.isEmpty():
            break
        if step_no % CHECKPOINT_EVERY == 0:
            seen = seen.checkpoint(eager=True)
    longest = seen.groupBy("job").agg(F.max("level").alias("level"))
    return (all_jobs.join(longest, "job", "left").join(upstream, "job", "left")
            .select("job", F.col("level").cast("int").alias("level"),
                    F.coalesce("upstream", F.lit(0)).cast("bigint").alias("upstream")))


def failed_jobs(lines: DataFrame) -> DataFrame:
    """Distinct jobs with a node line whose last status is 'failure'."""
    status = F.split_part("line", F.lit(","), F.lit(3))
    return node_jobs(lines.where(F.col("line").startswith("node,") & (status == "failure"))).distinct()


def downstream(links: DataFrame, starts: DataFrame) -> DataFrame:
    """The jobs of ``starts`` and every job that they lead to, ``JUMP`` links a round.

    Keeps one row per job, never pairs of jobs.
    """
    near = reduce(DataFrame.union, walks(links, JUMP)).distinct().checkpoint(eager=True)
    reached = frontier = starts.select("job").distinct().checkpoint(eager=True)
    rounds = 0
    while not frontier.isEmpty():
        frontier = (frontier.join(near, F.col("job") == F.col("src")).select(F.col("dst").alias("job")).distinct()
                    .join(reached, "job", "left_anti").checkpoint(eager=True))
        reached = reached.union(frontier)
        rounds += 1
        if rounds % CHECKPOINT_EVERY == 0:
            reached = reached.checkpoint(eager=True)
    return reached


def waves(links: DataFrame, jobs: DataFrame) -> DataFrame:
    """(job, wave): the longest chain of ``links`` that ends at each job; null on or behind a cycle.

    Each round takes the jobs that wait for nothing any more and lets their
    children wait for one job less. A job is thus taken one round after the last
    of its parents, which is the length of its longest chain, and jobs on or
    behind a cycle are never taken.
    """
    links = links.checkpoint(eager=True)
    waits = links.groupBy(F.col("child").alias("job")).agg(F.count("*").alias("_waits"))
    waiting = (jobs.join(waits, "job", "left").select("job", F.coalesce("_waits", F.lit(0)).alias("_waits"))
               .checkpoint(eager=True))
    placed = waiting.limit(0).select("job", F.lit(None).cast("int").alias("wave"))
    wave = 0
    while True:
        ready = waiting.where("_waits = 0").select("job")
        if ready.isEmpty():
            return placed.union(waiting.select("job", F.lit(None).cast("int")))
        placed = placed.union(ready.select("job", F.lit(wave)))
        freed = (ready.join(links, F.col("job") == F.col("parent"))
                 .groupBy(F.col("child").alias("job")).agg(F.count("*").alias("_freed")))
        waiting = (waiting.where("_waits > 0").join(freed, "job", "left")
                   .select("job", (F.col("_waits") - F.coalesce("_freed", F.lit(0))).alias("_waits"))
                   .checkpoint(eager=True))
        wave += 1
        if wave % CHECKPOINT_EVERY == 0:
            placed = placed.checkpoint(eager=True)


def rerun_plan(lines: DataFrame) -> DataFrame:
    """(job, failed, wave) of every job that failed or depends on one that did.

    Running the waves in order repairs a job's inputs before it starts. Jobs on
    or behind a dependency cycle have no wave.
    """
    checkpoint_root(lines.sparkSession)
    links = edges(lines).checkpoint(eager=True)
    failed = failed_jobs(lines).checkpoint(eager=True)
    again = downstream(links, failed).checkpoint(eager=True)
    among = links.join(again.withColumnRenamed("job", "parent"), "parent", "left_semi")
    return (waves(among, again).join(failed.withColumn("_failed", F.lit(True)), "job", "left")
            .select("job", F.coalesce("_failed", F.lit(False)).alias("failed"), "wave"))
