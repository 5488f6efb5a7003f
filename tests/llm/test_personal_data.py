"""Plain identifiers against the patterns that define them, disguises in four languages, and long texts."""

import random
import re

import pytest

from callfold.llm.personal_data import find_spans

DEFINED = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: Made up: numbers and addresses of nobody, whole and in pieces.
PIECES = ["a", "b.c", "@", ".", "1", "22", "255", "256", "4111 1111 1111 1111", "4111-1111", " ", "+", "(", "-", "_", "%", "é", "+1 269-555-3296", "\n", "1.2.3.4", "000", "@b.c"]


def holds(kind, found):
    digits = [int(c) for c in re.sub("[^0-9]", "", found)]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_plain_spans_equal_their_patterns():
    rng = random.Random(0)
    for _ in range(5000):
        text = "".join(rng.choices(PIECES, k=rng.randint(0, 14)))
        expected = [(kind, *m.span()) for kind, p in DEFINED.items() for m in re.finditer(p, text) if holds(kind, m[0])]
        assert [tuple(s[:3]) for s in find_spans(text) if s.plain] == expected


def test_a_long_part_of_an_ip_counts_by_its_value():
    assert [s.kind for s in find_spans("0" * 400 + "1.2.3.4")] == ["ip"]


@pytest.mark.parametrize(
    ("text", "kind"),
    [
        ("juan arroba ejemplo punto com", "email"),
        ("ana.ruiz (arroba) ejemplo (punto) es", "email"),
        ("jean.dupont arobase exemple point fr", "email"),
        ("max.muster at beispiel punkt de", "email"),
        ("plus trois trois un deux trois quatre cinq six sept huit neuf", "phone"),
        ("vier eins eins eins eins eins eins eins eins eins eins eins eins eins eins eins", "card"),
        ("uno punto dos punto tres punto cuatro", "ip"),
    ],
)
def test_disguises_in_other_languages(text, kind):
    #: Made-up identifiers.
    assert [(s.kind, s.start, s.end) for s in find_spans(f"ñ {text}, ñ")] == [(kind, 2, 2 + len(text))]


@pytest.mark.parametrize("text", ["look at this point in time", "le point du jour et un un deux", "stare at the dot in the middle"])
def test_prose_is_left_alone(text):
    assert not find_spans(text)


@pytest.mark.parametrize("piece", [" ", "a", "1", "1.", "a@", "joe@ex.com ", "4111 1111 1111 1111, ", "a at ", "+1 269-555-3296, ", "a dot "])
def test_time_grows_with_the_length_of_a_text(piece):
    """With time growing by the square, any of these would take minutes instead of a second."""
    find_spans("look at it" + piece * (400_000 // len(piece)) + "x")
