"""Personal data in texts: four exact patterns, and whatever else a semi-Markov random field marks."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.frames import named, with_computed
from panelcast.llm.segment_crf import TYPES, best_segments, luhn, trained_weights

BASE = TYPES[:4]
#: Every span holds a digit, an at sign or the start of an access key.
TRIGGER = re.compile(r"[0-9@]|AKIA")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
QUAD = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")
SPACE = re.compile(r"\s")
#: Characters around a trigger that are scored with it; longer unbroken runs are cut there.
CONTEXT = 80
Span = tuple[str, int, int]
FIELDS = ("kind", "start", "end", "exact")


def emails(text: str) -> list[Span]:
    """Addresses, found from their at signs: the local part is the run of allowed characters before it."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        if match := DOMAIN.match(text, at):
            start = at
            while start > last and text[start - 1] in LOCAL:
                start -= 1
            if start < at:
                last = match.end()
                found.append(("email", start, last))
        at = text.find("@", max(at + 1, last))
    return found


def base_spans(text: str) -> list[Span]:
    """Email addresses, IP addresses, card and phone numbers in that order; matches that fail their check are left out."""
    found = emails(text)
    found += [("ip", *m.span()) for m in QUAD.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in NUMBER.finditer(text) if 16 <= len(d := NOT_DIGIT.sub("", m[0])) <= 19 and luhn(d)]
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return found


def regions(text: str, triggers: list[int]) -> list[tuple[int, int]]:
    """Stretches of text around the triggers, from space to space, merged where they meet."""
    found: list[tuple[int, int]] = []
    for at in triggers:
        if found and at + CONTEXT // 2 < found[-1][1]:
            continue
        start, end = max(0, at - CONTEXT), min(len(text), at + CONTEXT)
        if start and (space := SPACE.search(text, start, at)):
            start = space.end()
        if found and start <= found[-1][1]:
            found[-1] = (found[-1][0], end)
        else:
            found.append((start, end))
    return found


def personal_spans(text: str | None, weights: dict[tuple[str, str], float]) -> list[tuple[str, int, int, bool]]:
    """All spans ordered by kind and start, with whether a pattern found them; the random field's never overlap those."""
    text = text or ""
    if not TRIGGER.search(text):
        return []
    found = [(*s, True) for s in base_spans(text)]
    covered = sorted((a, b) for _, a, b, _ in found)
    masked, last = [], 0
    for a, b in covered:  # the patterns' spans are settled, so the field sees blanks there
        masked += [text[last:a], " " * (b - max(a, last))]
        last = max(last, b)
    rest = "".join([*masked, text[last:]])
    for start, end in regions(rest, [m.start() for m in TRIGGER.finditer(rest)]):
        found += [(kind, start + a, start + b, False) for kind, a, b in best_segments(rest[start:end], weights)]
    return sorted(found, key=lambda s: (TYPES.index(s[0]), s[1]))


def find_personal_data(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``personal_spans``: kind, start and end (code points, end exclusive) of all personal data in the whole text.

    ``exact`` tells the spans of the fixed patterns from those that the random field adds. Kinds are email, ip,
    card, phone and secret, in this order. Null and empty texts have no spans.
    """
    weights = trained_weights()

    def compute(texts: pa.Array) -> list[pa.Array]:
        kind = pa.list_(pa.struct(list(zip(FIELDS, (pa.string(), pa.int32(), pa.int32(), pa.bool_()), strict=True))))
        return [pa.array([[dict(zip(FIELDS, s, strict=True)) for s in personal_spans(t.as_py(), weights)] for t in texts], kind)]

    return with_computed(df, text, compute, "personal_spans array<struct<kind:string,start:int,end:int,exact:boolean>>")


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: str | None, weights: dict[tuple[str, str], float]) -> str | None:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
    out, last = [], 0
    for kind, a, b, _ in sorted(personal_spans(text, weights), key=lambda s: (s[1], -s[2])):
        if a >= last:
            out += [text[last:a], f"<{kind}>"]
        last = max(last, b)
    return "".join([*out, text[last:]]) if out else text


def redact_personal_data(df: DataFrame, text: str = "text") -> DataFrame:
    """The same rows with personal data replaced by placeholders such as ``<email>``."""
    weights = trained_weights()
    compute = lambda texts: [pa.array([redact(t.as_py(), weights) for t in texts], pa.string())]
    return with_computed(df, text, compute, f"`{text}` string").select(*map(named, df.columns))
