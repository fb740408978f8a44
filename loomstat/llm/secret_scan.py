"""Find credentials in texts: known forms, and strings too random to be words.

Known forms (assignments to names like ``password``, access key ids, long hex
strings) are found by pattern.  Other keys show by their randomness: a window
slides over each long unbroken string, and where the Shannon entropy of the
characters in the window exceeds the limit of the string's character class,
the string is reported.  A long part between its signs counts too, so that a name before a key does not hide it.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

from pyspark.sql import DataFrame

from loomstat.llm.batches import map_texts
from loomstat.tasks import ship_with_tasks

ship_with_tasks(__name__)

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

WINDOW = 20
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}")
PART = re.compile(rf"[A-Za-z0-9]{{{WINDOW},}}")
#: Character classes of candidate strings, narrowest first, with the entropy in bits per character that a window must exceed.
#: Of random strings of 20 characters, 97% or more exceed the limits for hex digits and for one letter case with digits (also base32);
#: ordinary identifiers of these classes are rare.  Ordinary long numbers are as random as keys, so their limit is near the most possible.
CLASSES = (
    (re.compile(r"[0-9]+"), 3.3),
    (re.compile(r"[0-9a-fA-F]+"), 2.85),
    (re.compile(r"(?=.*[0-9])(?:[a-z0-9]+|[A-Z0-9]+)=*"), 3.35),
    (re.compile(r"(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])[A-Za-z0-9]+"), 3.8),
    (re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9+/_=-]+"), 4.0),
)
#: Part of an address or a name: a word, maybe numbered, or a number with up to two letters.
WORD = "(?:[A-Za-z]+[0-9]*|[0-9]+[a-z]{0,2})"
#: Strings that look random but are public: words and numbers joined by hyphens, underscores or slashes, identifiers in UUID form, version and date stamps.
ALLOWED = re.compile(
    rf"[A-Za-z]*|[-_/]*{WORD}(?:[-_/]+{WORD})+[-_/]*|"
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9]{4}-[0-9]{2}-[0-9]{2}[0-9_-]*|[=_-]+"
)


class Span(NamedTuple):
    """Code points from `start` up to, not including, `end`."""

    kind: str
    start: int
    end: int


#: What one character adds to the window's sum when it occurs n times.
TERMS = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def highest_entropy(text: str) -> float:
    """The largest Shannon entropy, in bits per character, of any window of `text`.

    With counts n of each character in a window of w, the entropy is
    log2(w) - sum(n log2 n) / w.  Moving on by one character changes two counts.
    """
    counts: dict[str, int] = {}
    total, least = 0.0, math.inf
    for i, char in enumerate(text):
        n = counts.get(char, 0)
        counts[char] = n + 1
        if i >= WINDOW:
            total += TERMS[n + 1] - TERMS[n] if char != text[i - WINDOW] else 0.0
            if char != (old := text[i - WINDOW]):
                total += TERMS[counts[old] - 1] - TERMS[counts[old]]
            counts[old] -= 1
        else:
            total += TERMS[n + 1] - TERMS[n]
        if i >= WINDOW - 1:
            least = min(least, total)
    return math.log2(WINDOW) - least / WINDOW if least < math.inf else 0.0


def looks_random(text: str) -> bool:
    limit = next((limit for chars, limit in CLASSES if chars.fullmatch(text)), None)
    return limit is not None and not ALLOWED.fullmatch(text) and highest_entropy(text) > limit


def find_secrets(text: str) -> list[Span]:
    """Spans by start, then in the order of KINDS.  An entropy span never overlaps one of a known form."""
    found = [Span("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [Span("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [Span("hex", *m.span()) for m in HEX.finditer(text)]
    known, at, reach = sorted(found, key=lambda s: s.start), 0, 0
    for m in CANDIDATE.finditer(text):
        while at < len(known) and known[at].start < m.end():
            reach = max(reach, known[at].end)
            at += 1
        if reach > m.start():
            continue
        if looks_random(m[0]) or any(looks_random(part) for part in PART.findall(m[0]) if part != m[0]):
            found.append(Span("entropy", *m.span()))
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def listed(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: id and `spans`, ``kind:start:end`` joined by commas.

    Null and empty texts have no spans.  Repeated rows stay.
    """
    def start():
        return lambda texts: [(listed(find_secrets(t)),) for t in texts]

    return map_texts(docs, start, {"spans": "string"}, id_col, text_col)


def redact(text: str, mask: str = "[SECRET]") -> str:
    """`text` with every secret replaced by `mask`; overlapping spans become one."""
    out, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join([*out, text[at:]])
