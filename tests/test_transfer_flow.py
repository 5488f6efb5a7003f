"""Scores of the transfer flow against a dense solution."""

import random
from collections import Counter

import numpy as np
import pytest

from callfold.plans.transfer_flow import queue_moves, transfer_flow


def dense_scores(moves):
    """The scores that solve the defining equations, dead ends spread evenly over all queues."""
    names = sorted({q for pair in moves for q in pair})
    n = len(names)
    chance = np.zeros((n, n))
    for (a, b), count in moves.items():
        chance[names.index(b), names.index(a)] = count
    out = chance.sum(axis=0)
    chance = np.where(out > 0, chance / np.where(out > 0, out, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * chance, np.full(n, 0.15 / n))))


def test_scores_solve_the_equations(spark):
    rng = random.Random(3)
    paths = [["sink"] if rng.random() < 0.1 else rng.sample("abcdefgh", rng.randrange(1, 6)) for _ in range(80)]
    paths = [p + ["sink"] * (rng.random() < 0.5 and p[-1] != "sink") for p in paths] + [["a", "b", "a", "b"], ["x", "y", "x"]]
    moves = Counter(pair for p in paths for pair in zip(p, p[1:]))
    stored = queue_moves(spark.createDataFrame([(p,) for p in paths], "queue_path array<string>"))
    assert {(r.source, r.target): r.moves for r in stored.collect()} == moves
    found = {r.queue_name: r for r in transfer_flow(stored).collect()}
    assert {q: r.score for q, r in found.items()} == pytest.approx(dense_scores(moves), rel=1e-4)
    for queue, r in found.items():
        assert r.transfers_in == sum(n for (_, b), n in moves.items() if b == queue)
        assert r.transfers_out == sum(n for (a, _), n in moves.items() if a == queue)


def test_no_transfers_give_no_queues(spark):
    moves = queue_moves(spark.createDataFrame([(["a"],)], "queue_path array<string>"))
    assert transfer_flow(moves).collect() == []
