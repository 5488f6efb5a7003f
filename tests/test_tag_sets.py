"""Frequent tag sets against all intersections of the tickets' tags."""

import math
import random

import pytest

from callfold.plans.tag_sets import frequent_tag_sets
from tests.builders import claims


def expected_sets(tickets, percent):
    """Every set of two or more tags that some tickets have in common and no further tag: brute force."""
    closed = set()
    for tags in {frozenset(t) for t in tickets.values()}:
        closed |= {tags & other for other in closed} | {tags}
    found = {}
    for tags in closed:
        n = sum(tags <= own for own in tickets.values())
        if len(tags) > 1 and 100 * n >= percent * len(tickets):
            chance = math.prod(sum(t in own for own in tickets.values()) / len(tickets) for t in tags)
            found[tuple(sorted(tags))] = (n, n / len(tickets), n / len(tickets) / chance)
    return found


@pytest.mark.parametrize("percent", [1, 5])
def test_sets_equal_all_intersections(spark, percent):
    rng = random.Random(11)
    shared = [f"long{i:02}" for i in range(80)]
    rows, tickets = [], {}
    for ticket in range(150):
        tickets[str(ticket)] = set()
        for _ in range(rng.choice([1, 1, 2])):
            tags = rng.sample(["a", "b", "B", "é", "z z", "c", "d"], rng.randrange(5))
            tags += shared[: rng.choice([79, 80])] if rng.random() < 0.2 else []
            tickets[str(ticket)] |= set(tags)
            text = ",".join(rng.choice(["{}", " {}\t", "{},", "{0},{0}", " {}"]).format(t) for t in tags)
            rows.append({"ticket_id": str(ticket), "tag_list": text if tags else rng.choice([None, "", " , "])})
    rows += rows[:20] + [{"ticket_id": None, "tag_list": "a,b"}] * 50
    found = frequent_tag_sets(claims(spark, *rows), percent).collect()
    expected = expected_sets(tickets, percent)
    assert len(found) == len(expected) > 3
    assert {tuple(r.tags): (r.tickets, r.share) for r in found} == {k: v[:2] for k, v in expected.items()}
    assert all(math.isclose(r.lift, expected[tuple(r.tags)][2]) for r in found)


def test_tickets_without_tags_give_no_sets(spark):
    assert frequent_tag_sets(claims(spark, {"tag_list": None}, {"tag_list": " ,"})).collect() == []
    assert frequent_tag_sets(claims(spark)).collect() == []
