"""The stream of bot-handled sessions against direct computation, with restarts and rows in any order."""

import datetime as dt
import random

from callfold.config import FactConfig
from callfold.schemas import TIMED_LEGS
from callfold.streaming.contained_sessions import read_sessions, start_stream
from tests.builders import bot_sessions

CFG = FactConfig(as_of=dt.date(2026, 1, 1))
FIRST = dt.datetime(2025, 8, 1)
DAY = dt.timedelta(hours=24)


def test_restarts_and_order_change_nothing(spark, tmp_path):
    rng = random.Random(5)
    times = [FIRST + dt.timedelta(hours=6 * i, seconds=s) for i in range(40) for s in (0, 1)]
    sessions = [(rng.choice([*"abcdef", None]), rng.choice(times), rng.choice([0, 0, 0, 1])) for _ in range(60)]
    sessions += [("a", dt.datetime(2025, 6, 30), 0), *sessions[:9]]
    legs = [(rng.choice([*"abcdx", None]), rng.choice([*times, None]), rng.choice(["inbound"] * 3 + ["Inbound"])) for _ in range(25)]
    legs += [("e", t + DAY, "inbound") for c, t, _ in sessions[:60] if c == "e"][:1] + legs[:5]

    def add_sessions(rows):
        made = [{"conversation_id": c, "conversation_start_datetime": t, "is_has_queue": q} for c, t, q in rows]
        bot_sessions(spark, *made).coalesce(1).write.mode("append").parquet(f"{tmp_path}/bots")

    def add_legs(rows):
        made = [(c, t, None, "Q", 1, direction) for c, t, direction in rows]
        spark.createDataFrame(made, TIMED_LEGS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/legs")

    def expected(known_sessions, known_legs):
        kept = {(c, t) for c, t, queue in known_sessions if queue == 0 and t >= dt.datetime(2025, 7, 1)}
        inbound = [(c, t) for c, t, direction in known_legs if direction == "inbound" and c and t]
        return {s: "BOTH" if any(c == s[0] and s[1] <= t <= s[1] + DAY for c, t in inbound) else "NOT_HUMAN" for s in kept}

    def run():
        query, table = start_stream(spark, f"{tmp_path}/bots", f"{tmp_path}/legs", CFG, files_per_batch=1)
        query.awaitTermination()
        found = read_sessions(spark, table).collect()
        assert len({r[:2] for r in found}) == len(found)
        return {(r.conversation_id, r.session_start): r.is_human for r in found}

    add_sessions(sessions[:30])
    add_legs(legs[20:])
    assert run() == expected(sessions[:30], legs[20:])
    add_sessions(sessions[30:])
    add_legs(legs[:20])
    final = expected(sessions, legs)
    assert run() == final and set(final.values()) == {"BOTH", "NOT_HUMAN"}
    assert run() == final
