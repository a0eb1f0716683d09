"""A small semi-Markov conditional random field that marks personal data and credentials.

Whole candidate segments are scored by features of the full span (its form, length, digits, checksum, the
word before it), and dynamic programming over segments of bounded length picks boundaries and types together.
The weights maximise the likelihood of generated example lines; no line comes from a corpus.
"""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict
from functools import lru_cache

TYPES = ("email", "ip", "card", "phone", "secret")
MAX_ATOMS = 15
ATOM = re.compile(r"[^\W_]+|\s+|[^\w\s]|_")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]{1,3}(\.[0-9]{1,3}){3}")
KEYWORD = re.compile(r"(?i)(?:pass(?:word|wd)|token|secret|api_?key)[\s\"':=]*$")
NOT_DIGIT = re.compile(r"[^0-9]+")
LETTER = re.compile(r"[^\W\d_]")
Candidate = tuple[int, int, tuple[str, ...]]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def features(text: str, start: int, end: int, named: bool) -> tuple[str, ...]:
    """What the whole span looks like and what stands beside it; ``named``: a word such as "password" leads to it."""
    span = text[start:end]
    digits = NOT_DIGIT.sub("", span)
    letters = bool(LETTER.search(span))
    outside = text[start - 1:start] + text[end:end + 1]
    found = ["any"]
    if "@" in span and EMAIL.fullmatch(span):
        found.append("address")
    if len(span) < 16 and IP.fullmatch(span):
        found.append("quad" if all(int(p) < 256 for p in span.split(".")) else "wide quad")
    if not letters and "." not in span and "+" not in span:
        found.append("checked number" if 16 <= len(digits) <= 19 and luhn(digits) else "other number")
    if span[0] == "+" and not letters and 8 <= len(digits) <= 15:
        found.append("international")
    if letters and span.isalnum() and len(span) >= 16:
        found.append("long code" if digits else "long word")
        if span[:4] == "AKIA" and len(span) == 20 and span.isupper():
            found.append("access key")
    if named:
        found.append("named value" if digits and letters and span.isalnum() else "named other")
    if any(c.isalnum() for c in outside):
        found.append("cut")
    if " " in span and letters:
        found.append("words")
    if not (span[0].isalnum() or span[0] in "+(") or not (span[-1].isalnum() or span[-1] == ")"):
        found.append("loose sign")
    return tuple(found)


def candidates(text: str) -> tuple[int, list[Candidate]]:
    """Number of atoms, and the segments worth scoring: up to MAX_ATOMS atoms, no space at the ends, a digit or an access key."""
    atoms = [m.span() for m in ATOM.finditer(text)]
    blank = [text[a].isspace() for a, _ in atoms]
    marked = [0]
    for a, b in atoms:
        marked.append(marked[-1] + any("0" <= c <= "9" for c in text[a:b]) + text.startswith("AKIA", a))
    named = [bool(KEYWORD.search(text, max(0, a - 24), a)) for a, _ in atoms]
    found = [(i, j, features(text, atoms[i][0], atoms[j - 1][1], named[i]))
             for i in range(len(atoms)) if not blank[i]
             for j in range(i + 1, min(i + MAX_ATOMS, len(atoms)) + 1) if not blank[j - 1] and marked[j] > marked[i]]
    return len(atoms), found


def score(weights: dict[tuple[str, str], float], kind: str, found: tuple[str, ...]) -> float:
    return sum(weights.get((kind, f), 0.0) for f in found)


def best_segments(text: str, weights: dict[tuple[str, str], float]) -> list[tuple[str, int, int]]:
    """Kind, start and end of the segments in the best joint segmentation of the text."""
    n, segments = candidates(text)
    ending = defaultdict(list)
    for i, j, found in segments:
        ending[j].append((i, found))
    # A segment's type only affects its own score, so the best one is settled once for each set of features.
    kinds = {found: max((score(weights, kind, found), kind) for kind in TYPES) for found in {s[2] for s in segments}}
    best, back = [0.0] * (n + 1), [None] * (n + 1)
    for j in range(1, n + 1):
        best[j] = best[j - 1]
        for i, found in ending[j]:
            value, kind = kinds[found]
            if best[i] + value > best[j]:
                best[j], back[j] = best[i] + value, (i, kind)
    atoms = [m.span() for m in ATOM.finditer(text)]
    chosen, j = [], n
    while j:
        if back[j]:
            i, kind = back[j]
            chosen.append((kind, atoms[i][0], atoms[j - 1][1]))
            j = i
        else:
            j -= 1
    return chosen[::-1]


def example_line(rng: random.Random) -> tuple[str, list[tuple[str, int, int]]]:
    """A made-up line of words with made-up personal data, credentials and harmless numbers, and its true spans."""
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    code = lambda n, signs="0123456789abcdef": "".join(rng.choice(signs) for _ in range(n))
    word = lambda: "".join(rng.choice("aeinorstlu") for _ in range(rng.randint(2, 11)))
    text, spans = word(), []
    for _ in range(rng.randint(1, 3)):
        kind = rng.choice([*TYPES, "secret", None, None, None])
        lead = ""
        if kind == "email":
            value = f"{word()}.{digits(2)}@{word()}{digits(1)}.example.com"
        elif kind == "ip":
            value = ".".join(str(rng.randint(1, 255)) for _ in range(4))
        elif kind == "card":
            body = "4" + digits(14)
            value = next(body + c for c in "0123456789" if luhn(body + c))
        elif kind == "phone":
            value = f"+{digits(1)} ({digits(3)}) {digits(3)}-{digits(4)}"
        elif kind == "secret":
            lead, value = rng.choice([("token = \"", code(40)), ("password=", code(20)), ("api_key: ", code(32)), ("", "AKIA" + code(16, "ABCDEFGHJKLMNPQRSTUVWXYZ234567"))])
        else:
            value = rng.choice([digits(rng.randint(1, 12)), f"{digits(1)}.{digits(1)}", f"20{digits(2)}-{digits(2)}-{digits(2)}",
                                f"{digits(2)}:{digits(2)}", word() * 3, f"{word()}{digits(2)}", f"token {word()}", f"v{digits(1)}.{digits(1)}.{digits(2)}"])
        text += " " + lead
        if kind:
            spans.append((kind, len(text), len(text) + len(value)))
        text += value + rng.choice(["", "", ".", ",", "###"]) + " " + word()
    return text, spans


@lru_cache(1)
def trained_weights(lines: int = 200, passes: int = 8, rate: float = 0.3) -> dict[tuple[str, str], float]:
    """Weights by stochastic gradient ascent on the log-likelihood of the example lines' true segmentations."""
    rng = random.Random(11)
    data = []
    for _ in range(lines):
        text, spans = example_line(rng)
        n, segments = candidates(text)
        atoms = [m.span() for m in ATOM.finditer(text)]
        true = {(a, b): kind for kind, a, b in spans}
        data.append((n, segments, [true.get((atoms[i][0], atoms[j - 1][1])) for i, j, _ in segments]))
    weights: dict[tuple[str, str], float] = defaultdict(float)
    for _ in range(passes):
        for n, segments, truth in data:
            scored = [(i, j, kind, score(weights, kind, found), found) for i, j, found in segments for kind in TYPES]
            starts, ends = defaultdict(list), defaultdict(list)
            for s in scored:
                starts[s[0]].append(s)
                ends[s[1]].append(s)
            ahead, behind = [0.0] * (n + 1), [0.0] * (n + 1)
            for j in range(1, n + 1):
                ahead[j] = log_sum([ahead[j - 1], *(ahead[s[0]] + s[3] for s in ends[j])])
            for i in range(n - 1, -1, -1):
                behind[i] = log_sum([behind[i + 1], *(behind[s[1]] + s[3] for s in starts[i])])
            for i, j, kind, value, found in scored:
                if (p := math.exp(ahead[i] + value + behind[j] - ahead[n])) > 1e-4:
                    for f in found:
                        weights[kind, f] -= rate * p
            for (_, _, found), kind in zip(segments, truth, strict=True):
                for f in found if kind else ():
                    weights[kind, f] += rate
    return dict(weights)


def log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))
