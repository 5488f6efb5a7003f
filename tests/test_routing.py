"""Reports on timed legs against direct computation over random legs."""

import datetime as dt
import random
from collections import Counter

import pytest

from callfold.config import FactConfig
from callfold.plans import routing
from callfold.schemas import TIMED_LEGS
from tests.builders import bot_sessions

CFG = FactConfig(as_of=dt.date(2026, 1, 1))
NEW_YEAR = dt.datetime(2025, 8, 1)
HALF_HOUR = dt.timedelta(minutes=30)


def at(seconds):
    return None if seconds is None else NEW_YEAR + dt.timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def legs():
    """Random legs with ties, repeats, nulls, legs of days and legs that end where an interval begins."""
    rng = random.Random(6)
    rows = []
    for _ in range(500):
        start = rng.choice([rng.randrange(0, 40_000), rng.randrange(0, 20) * 1800, None])
        length = rng.choice([0, 1, 600, 1800, 5400, rng.randrange(9000), 200_000, None])
        end = None if start is None or length is None else start + length
        queue = rng.choice(["A", " A\t", "B", "b", " C", None])
        direction = rng.choice(["inbound"] * 5 + ["Inbound", None])
        rows.append((rng.choice([*"uvwxyz", None]), at(start), at(end), queue, rng.choice([1, 2]), direction))
    return rows + rows[:40]


@pytest.fixture(scope="module")
def table(spark, legs):
    return spark.createDataFrame(legs, TIMED_LEGS).repartition(5)


def test_staffing_equals_a_look_at_every_moment(table, legs):
    kept = {r for r in legs if r[5] == "inbound" and r[3] and r[1] and r[2] and r[1] < r[2]}
    kept = [(r[3].strip(), r[1], r[2]) for r in kept]
    expected = {}
    for queue in {q for q, _, _ in kept}:
        own = [(s, e) for q, s, e in kept if q == queue]
        start = NEW_YEAR
        while start < max(e for _, e in own):
            end = start + HALF_HOUR
            inside = [(max(s, start), min(e, end)) for s, e in own if s < end and e > start]
            if inside:
                peak = max(sum(s <= moment < e for s, e in inside) for moment, _ in inside)
                busy = sum((e - s).total_seconds() for s, e in inside)
                expected[queue, start] = (sum(start <= s < end for s, _ in own), busy, peak)
            start = end
    found = routing.staffing_intervals(table, CFG).collect()
    assert {(r.queue_name, r.interval_start): (r.started, r.busy_seconds, r.peak_legs) for r in found} == expected
    assert len(found) == len(expected) and sum(r.started for r in found) == len(kept)


def test_a_busy_queue_is_added_up_by_interval(spark, table):
    """Only sums per interval are put in order by queue; the moments are spread over intervals."""
    plan = routing.staffing_intervals(table, CFG)._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert any("windowspecdefinition(queue_name" in w and "at#" in w and "interval#" in w for w in windows)


def path_of(legs, conversation):
    visits = sorted({(r[1], r[3].strip()) for r in legs if r[0] == conversation and r[1] and r[3] and r[5] == "inbound"})
    return [q for i, (_, q) in enumerate(visits) if i == 0 or visits[i - 1][1] != q]


def test_paths_and_pairs(table, legs):
    paths = {c: path_of(legs, c) for c in "uvwxyz"}
    pairs = Counter((p[0], p[-1]) for p in paths.values() if len(p) > 1)
    stored = routing.transfer_pairs(routing.conversation_ends(table, CFG))
    found = {r.conversation_id: r for r in routing.rank_paths(routing.transfer_paths(table, CFG), stored).collect()}
    assert {c: r.queue_path for c, r in found.items()} == {c: p for c, p in paths.items() if p}
    for r in found.values():
        n = pairs[r.first_queue, r.last_queue]
        assert (r.pair_conversations, r.pair_rank) == (n, 1 + sum(m > n for m in pairs.values()))


def test_ties_share_a_rank_and_a_return_is_a_transfer(spark):
    day = [NEW_YEAR + dt.timedelta(hours=h) for h in range(4)]
    visits = {"a": "XYX", "b": "XYX", "c": "XY", "d": "YX", "e": "XX", "f": "YZX"}
    rows = [(c, day[i], None, q, 1, "inbound") for c, path in visits.items() for i, q in enumerate(path)]
    df = spark.createDataFrame(rows, TIMED_LEGS)
    pairs = routing.transfer_pairs(routing.conversation_ends(df, CFG))
    found = {r.conversation_id: (r.transfers, r.pair_conversations, r.pair_rank) for r in routing.rank_paths(routing.transfer_paths(df, CFG), pairs).collect()}
    assert found == {"a": (2, 2, 1), "b": (2, 2, 1), "c": (1, 1, 3), "d": (1, 2, 1), "e": (0, None, None), "f": (2, 2, 1)}


def test_sessions_take_the_next_leg(spark, table, legs):
    rng = random.Random(7)
    times = [at(rng.choice([r * 1800 for r in range(25)])) for _ in range(60)]
    rows = [{"conversation_id": rng.choice([*"uvwxyzn", None]), "conversation_start_datetime": t, "is_has_queue": rng.choice([1, 1, 0, None])} for t in times]
    bots = bot_sessions(spark, *rows, *rows[:9], {"is_has_queue": 1, "conversation_id": "u", "conversation_start_datetime": dt.datetime(2025, 6, 30)})
    expected = {}
    for r in rows:
        session = r["conversation_id"], r["conversation_start_datetime"]
        if r["is_has_queue"] == 1 and session[0]:
            later = [(x[1], x[3] is None, (x[3] or "").strip()) for x in legs if x[0] == session[0] and x[5] == "inbound" and x[1] and x[1] >= session[1]]
            start, no_queue, queue = min(later, default=(None, True, None))
            expected[session] = (start, None if no_queue else queue, start and (start - session[1]).total_seconds())
    found = routing.bot_handoffs(bots, table, CFG).collect()
    assert {(r.conversation_id, r.session_start): (r.leg_start, r.queue_name, r.wait_seconds) for r in found} == expected
    assert len(found) == len(expected)


def test_routing_quality_counts_a_conversation_once_for_each_intent(spark):
    rows = [("a", at(0), None, "X", 1, "inbound"), ("a", at(9), None, "Y", 1, "inbound"), ("b", at(0), None, " X", 1, "inbound")]
    bots = bot_sessions(
        spark,
        *[{"conversation_id": c, "intent_type": i, "is_has_queue": 1} for c, i in (("a", "pay"), ("a", "pay"), ("a", None), ("b", "pay"), ("c", "pay"), (None, "pay"))],
        {"conversation_id": "b", "intent_type": "other", "is_has_queue": 0},
    )
    found = routing.routing_quality(routing.conversation_ends(spark.createDataFrame(rows, TIMED_LEGS), CFG), bots, CFG)
    assert {tuple(r) for r in found.collect()} == {("pay", "X", 2, 1), (None, "X", 1, 1)}
