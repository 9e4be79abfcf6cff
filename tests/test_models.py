"""Approximate estimates against exact answers; graph and learning jobs against their defining properties."""

import math
import os

import numpy as np
import pytest

from compare import duck
from crease.plans import estimates, models, teams
from crease.plans.warehouse import Warehouse


def test_distinct_batters_within_five_percent(spark, small_root, odd_root):
    for root in (small_root, odd_root):
        got = {r["batting_team"]: r["approx_players"] for r in estimates.run_approx_distinct_players_per_team(spark, root).collect()}
        exact = duck(root, estimates.EXACT_DISTINCT_BATTERS_SQL)
        assert set(got) == set(exact.batting_team)
        for team, players in zip(exact.batting_team, exact.players):
            assert abs(got[team] - players) <= 0.05 * players, (team, got[team], players)


def test_innings_quantiles_within_rank_error(spark, odd_root):
    got = estimates.run_approx_innings_total_quantiles(spark, odd_root).collect()
    values = np.sort(duck(odd_root, teams.INNINGS_TOTALS_SQL).runs.to_numpy())
    n = len(values)
    assert [r["q"] for r in got] == list(estimates.QUANTILES)
    for row in got:
        q, v = row["q"], row["runs"]
        assert v in set(values.tolist())
        assert (values < v).sum() <= (q + 0.01) * n
        assert (values <= v).sum() >= (q - 0.01) * n


def _brute_force_pagerank(edges, damping=0.85, rounds=2000):
    nodes = sorted({s for s, _, _ in edges} | {d for _, d, _ in edges})
    index = {n: i for i, n in enumerate(nodes)}
    size = len(nodes)
    out = np.zeros(size)
    matrix = np.zeros((size, size))
    for s, d, w in edges:
        matrix[index[d], index[s]] += w
        out[index[s]] += w
    with np.errstate(invalid="ignore", divide="ignore"):
        matrix = np.where(out > 0, matrix / out, 0.0)
    rank = np.full(size, 1.0 / size)
    for _ in range(rounds):
        rank = (1 - damping) / size + damping * (matrix @ rank + rank[out == 0].sum() / size)
    return dict(zip(nodes, rank))


def test_pagerank_matches_brute_force(spark, odd_root, scratch_dir):
    w = Warehouse.from_parquet(spark, odd_root)
    edges = [(r["src"], r["dst"], r["weight"]) for r in models.dismissal_edges(w.deliveries).collect()]
    got = {r["player_name"]: r["score"] for r in models.batter_bowler_rank(w, os.path.join(scratch_dir, "pr")).collect()}
    want = _brute_force_pagerank(edges)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for name, score in want.items():
        assert abs(got[name] - score) < 1e-9, name


def test_pagerank_of_a_made_up_graph(spark, scratch_dir):
    # a tiny graph with a dangling node (c) and a cycle
    edges = spark.createDataFrame([("a", "b", 2.0), ("b", "a", 1.0), ("a", "c", 1.0)], "src string, dst string, weight double")
    got = {r["player_name"]: r["score"] for r in models.pagerank(edges, os.path.join(scratch_dir, "pr")).collect()}
    want = _brute_force_pagerank([("a", "b", 2.0), ("b", "a", 1.0), ("a", "c", 1.0)])
    for name, score in want.items():
        assert abs(got[name] - score) < 1e-9


def _log_loss(labels, probabilities):
    eps = 1e-15
    return sum(-(y * math.log(max(p, eps)) + (1 - y) * math.log(max(1 - p, eps))) for y, p in zip(labels, probabilities)) / len(labels)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_winner_model_beats_the_bound(spark, data_dir, scale):
    from crease.sources.raw import read_parquet_table

    root = os.path.join(data_dir, scale)
    matches, standings = read_parquet_table(spark, root, "matches_raw"), read_parquet_table(spark, root, "standings_raw")
    examples = models.winner_examples(matches, standings).toPandas()
    predicted = models.match_winner_predictions(matches, standings).toPandas()
    test = examples[examples.match_number % 5 == 0]
    train = examples[examples.match_number % 5 != 0]
    assert sorted(predicted.match_number) == sorted(test.match_number)
    assert predicted.p_team1_win.between(0, 1).all()
    joined = test.merge(predicted, on="match_number")
    model_loss = _log_loss(joined.label, joined.p_team1_win)
    base_loss = _log_loss(test.label, [train.label.mean()] * len(test))
    assert model_loss <= base_loss + 0.01


def test_role_clusters_cover_every_profiled_player(spark, odd_root):
    w = Warehouse.from_parquet(spark, odd_root)
    first = {r["player_id"]: (r["cluster"], r["style"]) for r in models.player_role_clusters(w).collect()}
    profiled = {r["player_id"] for r in models.career_profiles(w).select("player_id").collect()}
    assert set(first) == profiled
    assert {c for c, _ in first.values()} <= set(range(models.ROLE_CLUSTERS))
    assert {s for _, s in first.values()} <= {"batting", "bowling", "all-round", "occasional"}
    again = {r["player_id"]: (r["cluster"], r["style"]) for r in models.player_role_clusters(Warehouse.from_parquet(spark, odd_root)).collect()}
    assert again == first


def test_players_without_a_record_have_the_usual_rate(spark, small_root):
    w = Warehouse.from_parquet(spark, small_root)
    players = models.career_profiles(w).toPandas()
    bowled = players[players.balls_bowled_per_match > 0]
    usual = (bowled.conceded_per_ball * bowled.balls_bowled_per_match * bowled.matches).sum() / (bowled.balls_bowled_per_match * bowled.matches).sum()
    others = players[players.balls_bowled_per_match == 0].conceded_per_ball
    assert len(others) and (others - usual).abs().max() < 1e-9


@pytest.mark.parametrize("all_out", [10, 6])
def test_net_run_rate_matches_a_brute_force(spark, small_root, monkeypatch, all_out):
    """Few sides of the small tables lose ten wickets, so fewer also count as all out here."""
    from crease.plans import teams
    from crease.plans.warehouse import build_deliveries

    monkeypatch.setattr(teams, "ALL_OUT", all_out)
    w = Warehouse.from_parquet(spark, small_root)
    got = {r["team"]: r for r in teams.net_run_rate(w).collect()}
    counted = {r.match_id for r in w.matches.collect() if r.match_type == "Group" and r.winner is not None}
    totals = {}
    for r in build_deliveries(w.raw.deliveries.distinct(), w.match_ids).collect():
        if r.match_id in counted:
            innings = totals.setdefault((r.match_id, r.innings, r.batting_team, r.bowling_team), [0, 0, 0])
            innings[0] += r.runs_off_bat + r.extras
            innings[1] += r.wides == 0 and r.noballs == 0
            innings[2] += r.wicket_type not in ("N/A", "retired hurt")
    expected = {}
    for (_, _, batting, bowling), (runs, legal, wickets) in totals.items():
        balls = max(legal, 300) if wickets >= all_out else legal
        for team, at in ((batting, 0), (bowling, 2)):
            sums = expected.setdefault(team, [0, 0, 0, 0])
            sums[at] += runs
            sums[at + 1] += balls
    assert {t: [r.runs_for, r.balls_for, r.runs_against, r.balls_against] for t, r in got.items()} == expected
    for team, (rf, bf, ra, bb) in expected.items():
        assert abs(got[team].computed_nrr - ((6 * rf / bf if bf else 0) - (6 * ra / bb if bb else 0))) < 6e-4


def test_unsettled_role_clusters_are_an_error(spark, small_root, monkeypatch):
    monkeypatch.setattr(models, "CLUSTER_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        models.player_role_clusters(Warehouse.from_parquet(spark, small_root))
