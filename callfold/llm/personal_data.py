"""Finding personal data in texts, disguised or plain, at its exact place in the source.

Plain identifiers are found by pattern. For disguised ones a text first passes through transducers
that rewrite look-alike letters, invisible characters, spelled digits ("four one five") and written
signs ("at", "[dot]"), in English, Spanish, French and German. Each rewrite remembers which source characters it stands for, so what is
found in the rewritten text is mapped back to the source, whose other characters never change.

Kinds: ``email``, ``ip``, ``card`` (payment cards, checked by the Luhn sum) and ``phone`` (with
country code). Positions count code points; ends are exclusive.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callfold.llm.pieces import groups_of

KINDS = ("email", "ip", "card", "phone")

#: What stands before the @ of an address, and what follows it.
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")

#: Plain identifiers: leftmost matches that don't overlap; a match failing its check is dropped.
#: Addresses are found from their @ outwards (see `addresses`), in time that grows with the text's length.
PLAIN = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}

#: Stricter forms, which tell numbers apart that stand side by side.
STRICT = {
    "ip": re.compile(r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])"),
    "card": re.compile(
        r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){2}[ -][0-9]{1,4}(?:[ -][0-9]{1,3})?|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})(?![0-9])"
    ),
    "phone": re.compile(r"\+[0-9]{1,3}(?:[ .-]?\([0-9]{1,4}\)|[ .-][0-9](?![0-9]))?(?:[ .-]?[0-9]{2,4}){2,5}(?![0-9])"),
}

#: Most digits of a phone number, by country code; numbers of other countries have up to 13.
PHONE_DIGITS = {
    code: digits
    for digits, codes in {
        10: "45 47 53 65",
        11: "1 7 27 31 32 33 34 36 40 41 48 51 56 61 66 93 94",
        12: "20 30 44 46 57 58 60 63 64 81 82 84 90 91 92 95 98",
        14: "62",
    }.items()
    for code in codes.split()
}

#: Letters of other scripts that look like Latin ones, each above the letter it stands for.
LOOK_ALIKES = str.maketrans(
    "аеорсухіјѕһԁԛԝкмтвнАВЕКМНОРСТУХІЈЅαοερινκτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
    "aeopcyxijshdqwkmtbhABEKMHOPCTYXIJSaoepivktuxABEZHIKMNOPTYX",
)

DIGIT_WORDS = {
    "zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4",
    "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4",
    "cinco": "5", "seis": "6", "siete": "7", "ocho": "8", "nueve": "9",
    "zéro": "0", "un": "1", "deux": "2", "trois": "3", "quatre": "4", "cinq": "5", "sept": "7", "huit": "8", "neuf": "9",
    "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4",
    "fünf": "5", "sechs": "6", "sieben": "7", "acht": "8", "neun": "9",
}

#: Digit words that tell a spelled number; the French "un" is too common to.
TELLING_DIGITS = DIGIT_WORDS.keys() - {"un"}

#: Endings that make "name at host dot com" an address rather than prose: all countries' and the common generic ones.
DOMAIN_ENDINGS = "|".join(
    """
    ac ad ae af ag ai al am ao aq ar as at au aw ax az ba bb bd be bf bg bh bi bj bm bn bo br bs bt bv bw by bz
    ca cc cd cf cg ch ci ck cl cm cn co cr cu cv cw cx cy cz de dj dk dm do dz ec ee eg er es et eu fi fj fk fm fo fr
    ga gb gd ge gf gg gh gi gl gm gn gp gq gr gs gt gu gw gy hk hm hn hr ht hu id ie il im in io iq ir is it je jm jo jp
    ke kg kh ki km kn kp kr kw ky kz la lb lc li lk lr ls lt lu lv ly ma mc md me mg mh mk ml mm mn mo mp mq mr ms mt mu
    mv mw mx my mz na nc ne nf ng ni nl no np nr nu nz om pa pe pf pg ph pk pl pm pn pr ps pt pw py qa re ro rs ru rw
    sa sb sc sd se sg sh si sj sk sl sm sn so sr ss st su sv sx sy sz tc td tf tg th tj tk tl tm tn to tr tt tv tw tz
    ua ug uk us uy uz va vc ve vg vi vn vu wf ws ye yt za zm zw
    com org net edu gov mil int info biz name pro aero coop museum jobs mobi travel tel cat asia post arpa
    app dev cloud online site website store shop tech blog club xyz top live news email space world life today agency
    digital design studio media group company solutions services network systems global page link wiki
    test example local localhost invalid
    """.split()
)

_DIGIT = "(?:" + "|".join(DIGIT_WORDS) + ")"
_DOT_WORD = "(?:dot|punto|punkt)"
_DOT = rf"(?:\s*[\[({{<]\s*(?:{_DOT_WORD}|point|\.)\s*[\])}}>]\s*|\s+{_DOT_WORD}\s+)"
# Blanks are taken along from their first one only, or a long run of them would be tried from each.
_AT = r"(?:(?<!\s)\s+)?[\[({<]\s*(?:at|arroba|arr?obase|@)\s*[\])}>]\s*"
_HOST = r"[A-Za-z0-9-]+"
_DIGITS = re.compile(rf"(?i)(?:\b(?:plus|más)[ -]+)?\b(?:{_DIGIT}|[0-9]+)(?:[ -]+(?:{_DIGIT}|[0-9]+)\b)+|(?:(?<=\bdot )|(?<=\bpunto )|(?<=\bpunkt )){_DIGIT}\b|\b{_DIGIT}(?=\s+{_DOT_WORD}\b)")
_SIGNS = re.compile(
    rf"(?i)(?P<at>{_AT}|(?<=[a-z0-9])\s+at\s+(?={_HOST}(?:(?:{_DOT}|\.){_HOST})*(?:{_DOT}[a-z]{{2,}}|\.(?:{DOMAIN_ENDINGS}))\b))"
    rf"|(?P<dot>(?<=[a-z0-9]){_DOT}(?=[a-z0-9]))"
)
_ODD_CHARACTERS = re.compile("[­​-‍⁠﻿Ͱ-ϿЀ-ԯ！-～\U0001d400-\U0001d7ff]")
#: Spoken signs that occur in addresses only, with the host that follows.
_SPOKEN_HOST = re.compile(rf"(?i)(?<=[a-z0-9])\s+(?:arroba|arr?obase|klammeraffe|ät)\s+{_HOST}(?:\s+(?:point|{_DOT_WORD})\s+{_HOST})*")
_SPOKEN_SIGN = re.compile(rf"(?i)\s+(?:(arroba|arr?obase|klammeraffe|ät)|point|{_DOT_WORD})\s+")
_SPOKEN_AT = re.compile(r"(?i)[a-z0-9]\s+at\s+[a-z0-9]")
_KNOWN_ENDING = re.compile(rf"(?i)\.(?:{DOMAIN_ENDINGS})\b")
_ARTICLE = re.compile(r"(?i)@(?:an?|the)\.")
_BRACKETED = re.compile(rf"(?i)[\[({{<]\s*(?:at|arroba|arr?obase|@|{_DOT_WORD}|point|\.)\s*[\])}}>]")
_SPOKEN_WORDS = re.compile(r" at |dot|punto|punkt").search
_SPOKEN_AT_WORDS = re.compile(r"arroba|obase|klammeraffe|ät").search


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    plain: bool


class Rewritten:
    """A text with replaced parts and the way back from its positions to those of the source."""

    def __init__(self, source: str):
        self.text = source
        self._starts = [0]
        self._parts = [(0, len(source), True)]  # source start and end, and whether it is unchanged

    def replace(self, parts: list[tuple[int, int, str]]) -> None:
        """Put new strings in place of parts (start, end, new) of the present text, given in order."""
        if not parts:
            return
        out, starts, mapped, at, size = [], [], [], 0, 0

        def keep(start: int, end: int) -> None:
            nonlocal size
            k = bisect_right(self._starts, start) - 1
            while start < end:
                stop = min(end, self._starts[k + 1] if k + 1 < len(self._starts) else len(self.text))
                a, b, same = self._parts[k]
                offset = start - self._starts[k]
                if stop > start:
                    starts.append(size)
                    mapped.append((a + offset, a + offset + stop - start, True) if same else (a, b, False))
                    size += stop - start
                start, k = stop, k + 1

        for start, end, new in parts:
            keep(at, start)
            out += self.text[at:start], new
            if new:
                starts.append(size)
                mapped.append((*self.source(start, end), False))
                size += len(new)
            at = end
        keep(at, len(self.text))
        out.append(self.text[at:])
        self.text, self._starts, self._parts = "".join(out), starts, mapped

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The source span that a span of the present text (not an empty one) stands for."""
        first, last = bisect_right(self._starts, start) - 1, bisect_right(self._starts, end - 1) - 1
        a, _, same = self._parts[first]
        c, d, same_end = self._parts[last]
        return a + (start - self._starts[first]) * same, c + end - self._starts[last] if same_end else d


def _plain_letter(char: str) -> str:
    if unicodedata.category(char) == "Cf":
        return ""
    plain = unicodedata.normalize("NFKC", char).translate(LOOK_ALIKES)
    return plain if plain.isascii() else char


def _spelled_digits(match: re.Match) -> list[tuple[int, int, str]]:
    """A spelled number without the gaps between its digits; numbers written in figures stay as they are."""
    words = list(re.finditer(r"\w+", match[0]))
    if all(w[0].isdigit() for w in words):
        return []
    parts, at = [], match.start()
    for word in words:
        new = "+" if word[0].lower() in ("plus", "más") else DIGIT_WORDS.get(word[0].lower(), word[0])
        parts.append((at, match.start() + word.end(), new))
        at = match.start() + word.end()
    return parts


def rewrite(text: str) -> Rewritten:
    """The text as its reader would take it: transducers run one after the other."""
    out = Rewritten(text)
    if _ODD_CHARACTERS.search(text):
        found = ((m.start(), m.end(), _plain_letter(m[0])) for m in _ODD_CHARACTERS.finditer(text))
        out.replace([x for x in found if x[2] != text[x[0]]])
    lower = out.text.lower()
    if not TELLING_DIGITS.isdisjoint(re.split(r"\W+", lower) if "-" in lower else lower.split()):
        out.replace([part for m in _DIGITS.finditer(out.text) for part in _spelled_digits(m)])
    if _SPOKEN_AT_WORDS(lower):
        spoken = ((m.start(), _SPOKEN_SIGN.finditer(m[0])) for m in _SPOKEN_HOST.finditer(out.text))
        out.replace([(at + s.start(), at + s.end(), "@" if s[1] else ".") for at, signs in spoken for s in signs])
        lower = out.text.lower()
    if _SPOKEN_WORDS(lower) or _BRACKETED.search(lower):
        out.replace([(m.start(), m.end(), "@" if m["at"] else ".") for m in _SIGNS.finditer(out.text)])
    return out


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _holds(kind: str, found: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        parts = [part.lstrip("0") for part in found.split(".")]
        return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)
    digits = re.sub("[^0-9]", "", found)
    return 13 <= len(digits) <= 19 and _luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def _shorter_forms(kind: str, found: str) -> list[str]:
    """A number and its beginnings that end with a group of digits, in the order in which they are to be tried.

    What follows a number may look like a part of it: an expiry date, a day, another number. Phone
    numbers have no check sum, so forms longer than their country's numbers are tried last.
    """
    if kind not in ("card", "phone"):
        return [found]
    forms = [found[: group.end()] for group in re.finditer("[0-9]+", found)][::-1]
    if kind == "phone":
        code = re.match(r"\+([17]|[0-9]{2})", found)
        most = PHONE_DIGITS.get(code[1], 13) if code else 13
        forms.sort(key=lambda form: len(re.sub(r"\(0\)|[^0-9]", "", form)) > most)
    return forms


def addresses(text: str) -> Iterator[tuple[int, int]]:
    """Where e-mail addresses stand: leftmost ones that don't overlap."""
    start, sign = 0, text.find("@")
    while sign >= 0:
        before = text[start:sign]
        local = len(before) - len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, sign + 1) if local else None
        if domain:
            yield sign - local, domain.end()
        start = domain.end() if domain else sign + 1
        sign = text.find("@", start)


class _Taken:
    """Parts of a text that belong to a span, in order and apart from each other."""

    def __init__(self, spans: list[Span]):
        self._starts: list[int] = []
        self._ends: list[int] = []
        for start, end in sorted((s.start, s.end) for s in spans):
            if self._ends and start < self._ends[-1]:
                self._ends[-1] = max(end, self._ends[-1])
            else:
                self._starts.append(start)
                self._ends.append(end)

    def take(self, start: int, end: int) -> bool:
        """Take a part, unless some of it is taken."""
        at = bisect_right(self._ends, start)
        if at < len(self._starts) and self._starts[at] < end:
            return False
        self._starts.insert(at, start)
        self._ends.insert(at, end)
        return True


def find_spans(text: str | None) -> list[Span]:
    """All spans of a text, by kind and then by start; plain ones are marked."""
    if not text:
        return []
    has_digit = re.search("[0-9]", text)
    found = {kind: [] for kind in KINDS}
    found["email"] = [Span("email", *span, True) for span in addresses(text)]
    for kind in PLAIN:
        if has_digit and (kind != "phone" or "+" in text):
            found[kind] = [Span(kind, *m.span(), True) for m in PLAIN[kind].finditer(text) if _holds(kind, m[0])]
    view = rewrite(text)
    if view.text != text or has_digit:
        taken = _Taken([s for spans in found.values() for s in spans])
        # From the most to the least certain kind; each part of the source belongs to one added span.
        for a, b in addresses(view.text):
            start, end = view.source(a, b)
            if _is_address(view.text[a:b], text[start:end]) and taken.take(start, end):
                found["email"].append(Span("email", start, end, False))
        for kind in STRICT:
            at = 0
            while match := STRICT[kind].search(view.text, at):
                # Where no form holds, another number may begin with the next group of digits.
                at = match.start() + 1 if kind == "card" else match.end()
                for form in _shorter_forms(kind, match[0]):
                    if not _holds(kind, form):
                        continue
                    start, end = view.source(match.start(), match.start() + len(form))
                    if taken.take(start, end):
                        found[kind].append(Span(kind, start, end, False))
                        at = match.start() + len(form)
                        break
    return [span for kind in KINDS for span in sorted(found[kind], key=lambda s: s.start)]


def _is_address(address: str, source: str) -> bool:
    """Whether "name at host.com" names a person's address, not a place or a dot.

    A name that looks like one is enough. Other names need a written "dot", a known ending and a host
    that isn't just an article ("stare at the dot in the middle").
    """
    if not _SPOKEN_AT.search(source) or re.search("[0-9._+-]", address.partition("@")[0]):
        return True
    return bool(re.search(rf"(?i){_DOT}", source) and _KNOWN_ENDING.search(address) and not _ARTICLE.search(address))


_SPANS = "array<struct<kind:string,start:int,end:int,plain:boolean>>"
_ARROW_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())])


def personal_data(text: Column) -> Column:
    """The spans of a string column as an array of (kind, start, end, plain)."""

    @F.arrow_udf(_SPANS)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            spans = [[s._asdict() for s in find_spans(text)] for texts in groups_of(batch) for text in texts]
            yield pa.array(spans, pa.list_(_ARROW_SPAN))

    return find(text)


def find_personal_data(docs: DataFrame, text_col: str = "text", spans_col: str = "personal_data") -> DataFrame:
    """`docs` with the personal data of each whole text in `spans_col`, by kind and then by start.

    ``plain`` marks undisguised identifiers. Null and empty texts have an empty list. An existing
    `spans_col` is replaced; all other columns and all rows stay, repeated rows too.
    """
    return docs.withColumn(spans_col, personal_data(F.col(text_col)))


def mask_spans(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans are replaced as one."""
    out, at = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= at:
            out += text[at : span.start], f"[{span.kind.upper()}]"
        at = max(at, span.end)
    return "".join([*out, text[at:]])


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` with personal data in the text replaced by ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``.

    Null texts stay null; texts without personal data, other columns and all rows stay as they are.
    """

    @F.arrow_udf("string")
    def mask(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = (None if not x.is_valid else x.as_py() for x in batch)
            yield pa.array([x and mask_spans(x, find_spans(x)) for x in texts], pa.string())

    return docs.withColumn(text_col, mask(F.col(text_col)))
