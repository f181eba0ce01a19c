"""Threads, shared members, forecast revisions and phrases on small made-up tables."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tables import comment_rows, write_tables

from skein.operators import link_rank as link_ranks
from skein.operators.forest import tree_positions
from skein.operators.link_rank import link_rank
from skein.plans import discussions, forecast_quality, phrases


def walked(parents: dict) -> dict:
    """Depth, root, children and nodes below of each node, by plain walks up."""
    ways = {}
    for node in parents:
        way = [node]
        while parents.get(way[-1], "?") not in (None, "?") and len(way) <= len(parents):
            way.append(parents[way[-1]])
        ways[node] = way if way[-1] in parents and parents[way[-1]] is None else None
    below = Counter(a for way in ways.values() if way for a in way[1:])
    children = Counter(parents.values())
    return {n: (len(w), w[-1], children[n], below[n]) if w else (None,) * 4 for n, w in ways.items()}


def test_positions_match_plain_walks(spark):
    rng = random.Random(3)
    parents = {f"chain{k}": f"chain{k - 1}" if k else None for k in range(70)}
    parents |= {f"tree{k}": f"tree{rng.randrange(k)}" if k > 2 else None for k in range(150)}
    parents |= {"circle1": "circle2", "circle2": "circle3", "circle3": "circle1", "self": "self", "tail": "circle1"}
    parents |= {"orphan": "nowhere", "child of orphan": "orphan", "grandchild": "child of orphan"}
    found = tree_positions(spark.createDataFrame(list(parents.items()), "id string, parent string")).collect()
    assert {r.id: (r.depth, r.root, r.children, r.below) for r in found} == walked(parents)


def test_only_nodes_with_a_parent_look_up(spark, monkeypatch):
    nodes = spark.createDataFrame([("a", None), ("b", None), ("c", "a"), ("d", "c")], "id string, parent string")
    plans, checkpoint = [], type(nodes).checkpoint
    monkeypatch.setattr(type(nodes), "checkpoint", lambda df, *args: plans.append(df._jdf.queryExecution().executedPlan().toString()) or checkpoint(df, *args))
    assert {r.id: r.depth for r in tree_positions(nodes).collect()} == {"a": 1, "b": 1, "c": 2, "d": 3}
    # Nodes without one would all meet in the task of the null key.
    assert plans and not any(re.search(r"Join \[up#\d+\], \[_at#\d+\], LeftOuter", p) for p in plans)


def test_positions_of_no_nodes(spark):
    assert tree_positions(spark.createDataFrame([], "id string, parent string")).count() == 0


def test_shared_members_with_one_who_is_everywhere(spark):
    rng = random.Random(4)
    members = {(f"g{g}", "everywhere") for g in range(40)} | {(f"g{rng.randrange(40)}", f"m{rng.randrange(60)}") for _ in range(300)}
    groups = defaultdict(set)
    for group, member in members:
        groups[group].add(member)
    want = {(a, b): len(x & y) for a, x in groups.items() for b, y in groups.items() if a < b and x & y}
    df = spark.createDataFrame(sorted(members), "group string, member string")
    for stripe in (3, 1000):
        assert {(r.a, r.b): r.shared for r in discussions.shared_members(df, stripe).collect()} == want


def test_related_communities_by_hand(spark):
    rows = [("A", "x"), ("a", "y"), ("b", "x"), ("b", "y"), ("c", "x"), ("c", "z"), ("d", "[deleted]"), ("a", "[deleted]"), (None, "x"), ("e", None)]
    root = write_tables(spark, {"comments": comment_rows([{"subreddit": s, "author": a} for s, a in rows])})
    found = [tuple(r) for r in discussions.related_communities(spark, root).orderBy("community", "rank").collect()]
    third = 1 / 3
    assert found == [("a", 1, "b", 2, 1.0), ("a", 2, "c", 1, third), ("b", 1, "a", 2, 1.0), ("b", 2, "c", 1, third), ("c", 1, "a", 1, third), ("c", 2, "b", 1, third)]


def forecast(city: str, fetched: int, hours: list) -> tuple:
    import datetime

    record = lambda time, temperature: (time, None, None, None, temperature, None, None, None, None)
    data = None if hours is None else (None, [record(*h) for h in hours])
    return city, datetime.datetime.fromtimestamp(fetched, datetime.timezone.utc), 0.0, 0.0, "UTC", data


def test_revisions_and_gaps_by_hand(spark):
    hour = 3600
    rows = [
        forecast("Rome", 0, [(2 * hour, 32.0), (3 * hour, None), (6 * hour, 50.0)]),
        forecast("Rome\t", 0, [(2 * hour, 32.0)]),  # says the same again
        forecast(" Rome", hour + 1, [(2 * hour, 41.0), (None, 1.0)]),
        forecast("Rome", 3 * hour, [(2 * hour, 50.0)]),
        forecast("Rome", 3 * hour, [(2 * hour, 59.0)]),  # as late and warmer, so this one is final
        forecast("Rome", 4 * hour, None),
    ]
    root = write_tables(spark, {"forecasts": rows})
    found = {r.lead_hours: (r.compared, r.mean_change, r.max_change) for r in forecast_quality.forecast_revisions(spark, root).collect()}
    assert found == {2: (1, 15.0, 15.0), 0: (1, 10.0, 10.0)}
    late = write_tables(spark, {"forecasts": [forecast("Oslo", 5 * hour + 60, [(3 * hour, 32.0)]), forecast("Oslo", 9 * hour, [(3 * hour, 41.0)])]})
    assert [tuple(r) for r in forecast_quality.forecast_revisions(spark, late).collect()] == [(-3, 1, 5.0, 5.0)]
    gaps = forecast_quality.forecast_gaps(spark, root).select("city", F.unix_seconds("gap_start"), F.unix_seconds("gap_end"), "hours").collect()
    assert [tuple(r) for r in gaps] == [("Rome", 4 * hour, 6 * hour, 2)]


def test_phrases_by_hand(spark):
    bodies = [f"machine learning {n}x helps" for n in "abcdefgh"] + ["learning helps", "machine works", "some other words"] * 2
    root = write_tables(spark, {"comments": comment_rows([{"subreddit": "x", "body": b} for b in bodies]), "stop_terms": [("Helps ", "base")]})
    pairs = Counter(p for b in set(bodies) for p in zip(b.split(), b.split()[1:], strict=False))
    n, both = sum(pairs.values()), pairs["machine", "learning"]
    first, second = sum(c for (u, _), c in pairs.items() if u == "machine"), sum(c for (_, v), c in pairs.items() if v == "learning")
    cells = [(both, first * second), (first - both, first * (n - second)), (second - both, (n - first) * second), (n - first - second + both, (n - first) * (n - second))]
    score = 2 * sum(o * math.log(o * n / e) for o, e in cells if o)
    rows = phrases.typical_phrases(spark, root).collect()
    assert [(r.first_word, r.second_word, r.freq) for r in rows] == [("machine", "learning", 8)]
    assert math.isclose(rows[0].score, score) and math.isclose(rows[0].expected, first * second / n)


def test_retention_by_hand(spark):
    times = {"x": [1420070400, 1422748800], "y": [1420070401], "z": [1422748801], "[deleted]": [1420070400]}
    root = write_tables(spark, {"comments": comment_rows([{"subreddit": "s", "author": a, "created_utc": str(t)} for a, ts in times.items() for t in ts])})
    found = sorted((str(r.cohort), str(r.month), r.size, r.active, r.share) for r in discussions.commenter_retention(spark, root).collect())
    assert found == [("2015-01-01", "2015-01-01", 2, 2, 1.0), ("2015-01-01", "2015-02-01", 2, 1, 0.5), ("2015-02-01", "2015-02-01", 1, 1, 1.0)]


def solved_ranks(n: int, links: dict) -> np.ndarray:
    """The ranks as the solution of their equations."""
    weights = np.zeros((n, n))
    for (a, b), w in links.items():
        weights[b, a] = w
    sent = weights.sum(0)
    share = np.where(sent > 0, weights / np.where(sent > 0, sent, 1), 1 / n)
    return np.linalg.solve(np.eye(n) - 0.85 * share, np.full(n, 0.15 / n))


def networks() -> dict:
    rng = random.Random(6)
    some = {(rng.randrange(60), rng.randrange(60)): rng.randint(1, 5) for _ in range(150)}
    hub = {(k, 0): 1 for k in range(1, 40)}
    return {
        "mixed": (60, {k: w for k, w in some.items() if k[0] != k[1]}),
        "chain": (30, {(k, k + 1): 1 for k in range(29)}),
        "to and fro": (42, hub | {(0, 40): 3, (40, 0): 1}),  # what moves never settles down between the two
        "no links": (3, {}),
    }


@pytest.mark.parametrize("name", list(networks()))
def test_link_ranks_solve_their_equations(spark, name):
    n, links = networks()[name]
    nodes = spark.range(n)
    found = link_rank(nodes, spark.createDataFrame([(*k, w) for k, w in links.items()], "source long, target long, weight long")).collect()
    assert len(found) == n and math.isclose(sum(r["rank"] for r in found), 1)
    want = solved_ranks(n, links)
    assert all(math.isclose(r["rank"], want[r.id], rel_tol=1e-4) for r in found)


def test_passes_run_among_relays_only(spark, monkeypatch):
    rows, kept = [], link_ranks.kept
    monkeypatch.setattr(link_ranks, "kept", lambda df, name: rows.append((name, df.count())) or kept(df, name))
    links = {(k, 0): 1 for k in range(5, 50)} | {(0, 1): 1, (1, 0): 2, (1, 2): 1, (1, 3): 1}
    found = link_rank(spark.range(60), spark.createDataFrame([(*k, w) for k, w in links.items()], "source long, target long, weight long")).collect()
    assert np.allclose([r["rank"] for r in sorted(found)], solved_ranks(60, links), rtol=1e-4, atol=0)
    assert {n for name, n in rows if name == "ranks"} == {2}  # 0 and 1 answer each other


def test_influence_by_hand(spark):
    lines = [
        ("a1", "ann", "t3_p"), ("b1", "bob", "t1_a1"), ("b2", "bob", "t1_a1"), ("c1", "cid", "t1_b1"), ("a2", "ann", "t1_a1"),
        ("x1", "[deleted]", "t1_a1"), ("x2", None, "t1_a1"), ("c2", "cid", "t1_x1"), ("c3", "cid", "t3_a1"), ("d1", "dan", "t1_gone"),
    ]
    rows = [{"id": i, "author": a, "parent_id": p, "subreddit": "s"} for i, a, p in lines]
    rows += [{"id": "d2", "author": "dan", "parent_id": "t1_a1", "retrieved_on": 5}, {"id": "d2", "author": "dan", "parent_id": "t1_c1", "retrieved_on": 6}] * 2
    found = {r.author: r for r in discussions.influential_commenters(spark, write_tables(spark, {"comments": comment_rows(rows)})).collect()}
    assert {a: r.replies_received for a, r in found.items()} == {"ann": 2, "bob": 1, "cid": 1, "dan": 0}
    names = ["ann", "bob", "cid", "dan"]
    want = solved_ranks(4, {(1, 0): 2, (2, 1): 1, (3, 2): 1})
    assert all(math.isclose(found[a].influence, w, rel_tol=1e-4) for a, w in zip(names, want, strict=True))
    assert discussions.influential_commenters(spark, write_tables(spark, {"comments": []})).count() == 0


def test_recommendations_by_plain_sums(spark):
    rng = random.Random(8)
    taste = lambda m: range(0, 8) if m % 2 else range(8, 16)
    members = {(f"g{g:02}", f"m{m}") for m in range(60) for g in rng.sample(taste(m), 4)} | {(f"g{g:02}", "everywhere") for g in range(16)} | {("alone", "hermit")}
    groups, mine = defaultdict(set), defaultdict(set)
    for g, m in members:
        groups[g].add(m)
        mine[m].add(g)
    likeness = lambda a, b: len(groups[a] & groups[b]) / len(groups[a] | groups[b])
    found = defaultdict(list)
    for r in discussions.recommended(spark.createDataFrame(sorted(members), "group string, member string"), 3).orderBy("author", "rank").collect():
        found[r.author].append((r.community, r.score))
    for m, known in mine.items():
        scores = {g: round(sum(likeness(g, k) for k in known) / len(known), 12) for g in groups if g not in known}
        best = sorted(((g, s) for g, s in scores.items() if s > 0), key=lambda x: (-x[1], x[0]))[:3]
        assert [g for g, _ in found[m]] == [g for g, _ in best] and np.allclose([s for _, s in found[m]], [s for _, s in best])
        if m.startswith("m"):  # recommended groups are to the member's taste
            assert all(int(g[1:]) in taste(int(m[1:])) for g, _ in found[m])


def test_recommendations_add_up_where_the_members_are(spark, monkeypatch):
    monkeypatch.setattr(discussions, "MEMBERSHIPS", 9)
    members = spark.createDataFrame([(f"g{g}", f"m{m}") for m in range(9) for g in range(m % 3, 6)], "group string, member string")
    plan = discussions.recommended(members, 3)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(member#") == 1  # what groups say to members isn't shuffled
