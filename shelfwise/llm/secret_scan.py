"""Secrets in texts: known formats, and values that would take many guesses.

Three patterns find assignments to credential names, access key ids and long
hexadecimal strings.  Further values beside a credential name are judged by
how many guesses an attacker would need: dynamic programming finds the
cheapest way to build the value from words, dates, repeats, keyboard walks and
single characters.  Ordinary words and placeholders such as ``password1234``
are cheap; a generated key is not.  Expressions of program code that only name
where a secret is kept aren't judged.
"""

from __future__ import annotations

import hashlib
import re
from math import log10

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
# A credential name, then ":", "=" or "is", then a value.
CONTEXT = re.compile(r"""(?:passw|passphrase|pwd|secret|token|api[_-]?key|access[_-]?key|private[_-]?key|credential)"""
                     r"""[a-z0-9_-]{0,20}["']?(?:\x20{0,8}[:=]\x20{0,8}|\x20is\x20)["']?([^\s"'<>]{8,})""",
                     re.IGNORECASE | re.ASCII)
HINTS = ("passw", "passphrase", "pwd", "secret", "token", "key", "credential")

MIN_GUESSES = 10.0  # as a power of ten

# Words that people put into passwords, the commonest first.
COMMON_WORDS = """password admin user login welcome letmein secret test example changeme default guest root
    master hello dragon monkey shadow sunshine princess football baseball superman batman michael jordan
    love lovely flower summer winter spring autumn monday friday january march april june july august
    october november december qwerty abc pass key token value your the and for this that with from here
    none null true false string insert replace sample demo dummy temp placeholder server client access
    account system computer internet google orange apple banana cookie coffee chocolate cheese pepper
    ginger tiger eagle falcon lion wolf horse angel heaven jesus freedom liberty trust magic star storm
    silver golden diamond purple yellow green blue black white red hunter ranger soccer hockey killer
    charlie daniel thomas robert george andrew jessica ashley nicole jennifer buster maggie my is not""".split()
WORD_COST = {w: log10(rank + 2) for rank, w in enumerate(COMMON_WORDS)}
LONGEST = max(map(len, WORD_COST))
KEY_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
KEY_AT = {key: (x, y) for y, row in enumerate(KEY_ROWS) for x, key in enumerate(row)}
DATE = re.compile(r"(?:19|20)\d\d(?:([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01]))?|(?:0[1-9]|[12]\d|3[01])([-/.]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d")
# Stretches of letters written like one word.  Those that can be spoken cost as much as a word of any language.
WORD = re.compile(r"[A-Z]?[a-z]{3,}|[A-Z]{4,}|[^\W\d_A-Za-z]+(?:[^\W\d_])*")
UNSPOKEN = re.compile(r"[bcdfghjklmnpqrstvwxz]{5}", re.IGNORECASE)
WORD_GUESSES = 4.0
CLOSING = ".,;:!?)]}>*`\u2026\u201d\u2019"
# A call, a subscript, a placeholder, or names joined by dots.
CODE = re.compile(r"[A-Za-z_][\w.]*[\[({]|[$%{]|[A-Za-z_]+(?:\.[A-Za-z_]+)+(?:\(|$)", re.ASCII)
LEET = str.maketrans("@013457$", "aoieastS".lower())


def _runs(value: str) -> tuple[list[int], list[int]]:
    """For each place, where the repeat and where the keyboard walk from there ends."""
    repeat, walk = [len(value)] * len(value), [len(value)] * len(value)
    for i in range(len(value) - 2, -1, -1):
        if value[i] != value[i + 1]:
            repeat[i] = i + 1
        else:
            repeat[i] = repeat[i + 1]
        a, b = KEY_AT.get(value[i]), KEY_AT.get(value[i + 1])
        near = a and b and a != b and abs(a[0] - b[0]) <= 1 and abs(a[1] - b[1]) <= 1
        walk[i] = walk[i + 1] if near else i + 1
    return repeat, walk


def _spoken(word: str) -> bool:
    """Whether letters look like a word: enough vowels, no long run of consonants; other scripts always do."""
    vowels = sum(c in "aeiouyAEIOUY" or c > "\x7f" for c in word)
    return 4 * vowels >= len(word) and not UNSPOKEN.search(word)


def parts_from(value: str) -> list[list[tuple[int, float]]]:
    """For each place, the (end, cost) of every part that can start there."""
    small = value.lower()
    plain = small.translate(LEET)
    repeat, walk = _runs(small)
    out = []
    for i, char in enumerate(value):
        kind = 1.0 if char.isdigit() else 1.42 if char.islower() else 1.72 if char.isupper() else 1.52
        parts = [(i + 1, kind)]
        for end in range(i + 2, min(i + LONGEST, len(value)) + 1):
            cost = WORD_COST.get(small[i:end])
            if cost is None and (cost := WORD_COST.get(plain[i:end])) is not None:
                cost += 0.6
            if cost is not None:
                parts.append((end, cost + 0.3 + 0.3 * (value[i:end] != small[i:end])))
        if repeat[i] - i >= 3:
            parts.append((repeat[i], kind + log10(repeat[i] - i)))
        if walk[i] - i >= 3:
            parts.append((walk[i], log10(len(KEY_AT)) + 0.5 * log10(walk[i] - i) + 0.5))
        if date := DATE.match(value, i):
            parts.append((date.end(), 2.0 if date.end() - i == 4 else 4.5))
        out.append(parts)
    for word in WORD.finditer(value):
        if _spoken(word[0]):
            out[word.start()].append((word.end(), WORD_GUESSES))
    return out


def guess_cost(value: str) -> float:
    """Guesses for the cheapest segmentation of ``value``, as a power of ten; time grows with its length."""
    best = [0.0] + [float("inf")] * len(value)
    for i, parts in enumerate(parts_from(value)):
        for end, cost in parts:
            best[end] = min(best[end], best[i] + cost)
    return best[-1]


def find_secrets(text: str | None) -> list[tuple[int, int, int]]:
    """(start, kind, end) of each span in a text, by start and then kind; ends are exclusive.

    Kinds are places in ``KINDS``.  A "guess" span is a value that overlaps no
    other span.  Null and empty texts have none.
    """
    text = text or ""
    small = text.lower()
    hinted = any(h in small for h in HINTS)
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12] if hinted else []
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18] if "AKIA" in text else []
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if hinted:
        known = sorted(spans)
        at, reach = 0, 0
        for m in CONTEXT.finditer(text):
            value = m[1].rstrip(CLOSING)
            start, end = m.start(1), m.start(1) + len(value)
            while at < len(known) and known[at][0] < end:
                reach, at = max(reach, known[at][2]), at + 1
            if reach <= start and len(value) >= 8 and not CODE.match(value) and guess_cost(value) >= MIN_GUESSES:
                spans.append((start, 3, end))
    return sorted(spans)


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


REPORT = "n_assign bigint, n_access bigint, n_hex bigint, n_guess bigint, base_sha256 string, spans string"


def secret_report(texts: pd.Series) -> pd.DataFrame:
    """Counts by kind, a digest of the pattern spans, and all spans as kind:start:end (code points)."""
    rows = []
    for text in texts:
        spans = find_secrets(text)
        kinds = [kind for _, kind, _ in spans]
        base = hashlib.sha256(_listed([s for s in spans if s[1] < 3]).encode()).hexdigest()
        rows.append((*[kinds.count(k) for k in range(4)], base, _listed(spans)))
    return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "n_guess", "base_sha256", "spans"])


def redacted(texts: pd.Series) -> pd.Series:
    """Each text with ``[secret]`` in place of every span; overlapping spans become one."""
    def one(text):
        out, at = [], 0
        for start, _, end in find_secrets(text):
            if start >= at:
                out += [text[at:start], "[secret]"]
            at = max(at, end)
        return "".join(out) + text[at:] if out else text
    return texts.map(one, na_action="ignore")


def scan_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and the columns of ``secret_report`` for every row of ``docs``."""
    return docs.select("doc_id", F.pandas_udf(secret_report, REPORT)(F.col("text")).alias("r")).select("doc_id", "r.*")


def without_secrets(text: Column) -> Column:
    """``text`` with its secrets redacted; null stays null."""
    return F.pandas_udf(redacted, "string")(text)
