"""Licence detection by ordered signature rules."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from importlib import resources

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Everything in ASCII but letters and digits parts words.
PARTING = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
GRANT = r"(?:licensed|released|distributed|published|available|provided|covered) under (?:the )?(?:terms of )?(?:the )?"
TAG = r"spdx license identifier "
SCANNED = ("id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, "
           "labels string, score double, spans array<struct<label:string,first:int,last:int,rule:string>>")

COLUMNS = ["id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"]


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: str
    pattern: regex.Pattern
    priority: int
    score: float
    kind: str


def _entries(name: str) -> Iterator[list[str]]:
    for line in resources.files(__package__).joinpath(name).read_text().splitlines():
        if line and not line.startswith("#"):
            yield [part.strip() for part in line.split(" | ", 2)]


@cache
def rules() -> list[Rule]:
    """All rules, highest priority first: identifiers, grants, licence texts, then bare names.

    Each licence name gives three rules: its machine-readable identifier, a sentence that
    grants under it, and the name alone. A short name needs the word licence beside it, or a grant.
    """
    out = []
    for label, keyword, pattern in _entries("license_texts.txt"):
        out.append((label, keyword, pattern, 2, 0.95, "text"))
    for label, keyword, pattern in _entries("license_rules.txt"):
        tag = " ".join(label.encode().translate(PARTING).decode().split())
        out += [(label, "spdx", f"{TAG}{tag}(?: only| or later)?", 4, 1.0, "tag"),
                (label, keyword, f"{GRANT}(?:{pattern})(?: or later| or any later version)?", 3, 0.9, "grant"),
                (label, keyword, pattern, 1, 0.7, "name")]
    for label, keyword, pattern in _entries("license_short_names.txt"):
        out += [(label, keyword, f"{GRANT}(?:{pattern})(?: licen[cs]e)?", 3, 0.9, "grant"),
                (label, keyword, f"(?:{pattern}) licen[cs]ed?", 1, 0.7, "name")]
    out.sort(key=lambda r: -r[3])
    return [Rule(label, keyword, regex.compile(rf"(?<= )(?:{pattern})(?= )"), *rest)
            for label, keyword, pattern, *rest in out]


@cache
def by_keyword() -> dict[bytes, list[Rule]]:
    """Rules by the keyword that lets them run."""
    out: dict[bytes, list[Rule]] = {}
    for rule in rules():
        out.setdefault(rule.keyword.encode(), []).append(rule)
    return out


def detect(folded: bytes) -> list[tuple[Rule, int, int]]:
    """Detections ``(rule, start, end)`` that no better one overlaps by containment, in text order.

    Only rules whose keyword occurs are run. Of two detections where one's interval lies in
    the other's, the rule of higher priority stays, and of equal priority the longer interval,
    then the label first in the alphabet.
    """
    open_rules = [rule for keyword, some in by_keyword().items() if keyword in folded for rule in some]
    if not open_rules:
        return []
    line = folded.decode()
    found = [(rule, m.start(), m.end()) for rule in open_rules for m in rule.pattern.finditer(line)]
    found.sort(key=lambda d: (-d[0].priority, d[1] - d[2], d[1], d[0].label))
    kept: list[tuple[int, int, Rule]] = []  # by start, and so by end too: none contains another
    for rule, start, end in found:
        at = bisect_right(kept, start, key=lambda k: k[0])
        inside = at and kept[at - 1][1] >= end
        around = at < len(kept) and kept[at][1] <= end
        if not inside and not around and not (at and kept[at - 1][0] == start):
            kept.insert(at, (start, end, rule))
    return [(rule, start, end) for start, end, rule in kept]


def scan(text: str | None) -> tuple:
    """The columns of :func:`scan_licenses`, without the id, for one text."""
    words = (text or "").encode("utf-8", "replace").lower().translate(PARTING).split()
    folded = b" ".join([b"", *words, b""])
    base = []
    for phrase, label in PHRASES.items():
        at = folded.find(needle := b" " + phrase.encode() + b" ")
        while at >= 0:
            base.append((at, label))
            at = folded.find(needle, at + 1)
    kept = detect(folded)
    if not base and not kept:
        return len(words), 0, None, None, "", "", 0.0, []
    line = folded.decode()
    bytes_before = [i for i, c in enumerate(folded) if c == 32]
    chars_before = [i for i, c in enumerate(line) if c == " "]
    base = sorted((bisect_right(bytes_before, at) - 1, label) for at, label in base)
    own = {label for _, label in base}
    return (len(words), len(base), base[0][0] if base else None, base[-1][0] if base else None,
            ",".join(sorted(own)), ",".join(sorted(own | {rule.label for rule, _, _ in kept})),
            max([0.6 * bool(base), *(rule.score for rule, _, _ in kept)]),
            [{"label": rule.label, "first": bisect_right(chars_before, a) - 1,
              "last": bisect_right(chars_before, b - 1) - 1, "rule": rule.kind} for rule, a, b in kept])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences named in every text of ``docs``, one row for each row.

    Columns: ``id``; ``n_words``; ``n_base``, the places of the three base phrases, with
    their smallest and largest first word ``first_word`` and ``last_word`` (counted from 0, else
    null) and ``base_labels``; ``labels``, those and the rules' labels, distinct and sorted;
    ``score``, the confidence of the surest detection; ``spans``, each detection's words. A null
    text counts as empty and has no labels. Other columns are not read.
    """
    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([scan(t) for t in batch["text"]], columns=COLUMNS[1:], dtype=object)
            found.insert(0, "id", batch["id"].astype("Int64").to_numpy(object))
            yield found

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInPandas(
        scanned, SCANNED)
