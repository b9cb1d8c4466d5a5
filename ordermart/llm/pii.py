"""Personal data in texts, also where a writer has disguised it.

Plain identifiers are found in the text as it is.  Disguises are then undone by
a chain of transducers, each of which rewrites the text and keeps, for every
character that it puts out, the range of source characters that it stands for:

1. look-alike letters, digits and signs of other scripts become ASCII,
2. spelled digits ("plus four nine ...", "sieben acht neun") become digits,
3. "name [at] host (dot) org" and "name at host dot org" become "name@host.org",
   also if only some of the signs are disguised, and "1 dot 2" becomes "1.2".

What is found in the rewritten text is reported at its place in the source.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

# No run of digits is entered in its middle: what starts there was part of a match before, or fails alike.
_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")

#: Letters and signs of other scripts that look like ASCII ones.
LOOK_ALIKES = {
    "А": "A", "В": "B", "Е": "E", "К": "K", "М": "M", "Н": "H", "О": "O", "Р": "P", "С": "C", "Т": "T", "Х": "X",
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s",
    "Α": "A", "Β": "B", "Ε": "E", "Ζ": "Z", "Η": "H", "Ι": "I", "Κ": "K", "Μ": "M", "Ν": "N", "Ο": "O", "Ρ": "P",
    "Τ": "T", "Υ": "Y", "Χ": "X", "ο": "o", "ν": "v",
    "\u2024": ".", "\u2010": "-", "\u2011": "-", "\u2012": "-", "\u2013": "-", "\u2212": "-",
    "\u00a0": " ", "\u2009": " ", "\u202f": " ",
}
# The full-width forms of ASCII, and the decimal digits of every script.
LOOK_ALIKES |= {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)}
LOOK_ALIKES |= {chr(c): str(unicodedata.digit(chr(c))) for c in range(0x80, 0x1FBFA) if chr(c).isdecimal()}
_LOOK_ALIKE = re.compile("[" + "".join(map(re.escape, LOOK_ALIKES)) + "]")

#: The digits as they are spelled in English, German, French and Spanish.
DIGIT_WORDS = {
    "zero": 0, "oh": 0, "one": 1, "two": 2, "three": 3, "four": 4, "five": 5, "six": 6, "seven": 7, "eight": 8, "nine": 9,
    "eins": 1, "zwei": 2, "drei": 3, "vier": 4, "fünf": 5, "sechs": 6, "sieben": 7, "acht": 8, "neun": 9,
    "zéro": 0, "deux": 2, "trois": 3, "quatre": 4, "cinq": 5, "sept": 7, "huit": 8, "neuf": 9,
    "cero": 0, "uno": 1, "dos": 2, "tres": 3, "cuatro": 4, "cinco": 5, "seis": 6, "siete": 7, "ocho": 8, "nueve": 9,
}
#: Digits that are also very common words; they count only in a run with others.
COMMON_DIGIT_WORDS = {"null": 0, "un": 1, "une": 1}
_ALL_DIGIT_WORDS = DIGIT_WORDS | COMMON_DIGIT_WORDS
_DIGIT = "(?:" + "|".join(sorted(_ALL_DIGIT_WORDS, key=len, reverse=True)) + ")"
# Fewer than four in a row are ordinary words.
_SPELLED = re.compile(rf"(?<!\w)(?:plus[\x20-]+)?{_DIGIT}(?:[\x20,-]+(?:{_DIGIT}|[0-9]+)){{3,}}(?!\w)", re.IGNORECASE)
# A run between words at its ends that may be articles.
_ARTICLES = re.compile(r"(?:une?[\x20,-]+)?(.*?)(?:[\x20,-]+une?)?", re.IGNORECASE)
_WORD = re.compile(r"(plus)[\x20-]+|[^\W\d_]+", re.IGNORECASE)
_BRACKETED = re.compile(r"[\[({<]\x20*(at|dot|punkt|punto|point|arroba|arobase)\x20*[\])}>]", re.IGNORECASE)
# Only before a host with a disguised dot: "look at example.org" is prose, and so may "at noon (point)" be.
_AT = re.compile(r"(?<=[A-Za-z0-9])\x20+at\x20+(?=[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*+"
                 r"(?:\x20+dot\x20+|\x20*(?:\(\x20*(?:dot|punkt|punto)\x20*\)|[\[{<]\x20*(?:dot|punkt|punto|point)\x20*[\]}>])\x20*)[A-Za-z0-9-])", re.IGNORECASE)
_DOT = re.compile(r"(?<=[A-Za-z0-9])\x20+dot\x20+(?=[A-Za-z0-9])", re.IGNORECASE)


class Rewritten:
    """A text and, for each of its characters, the source range behind it."""

    def __init__(self, text: str):
        self.text = text
        self.begin = self.end = None  # as long as nothing is rewritten
        self.articles = False  # whether a spelled number begins or ends with what may be an article

    def replace(self, pattern: re.Pattern, put: Callable[[re.Match], str]) -> None:
        """Rewrite each match; every character put in stands for all of it."""
        if self.begin is None:
            self.begin = np.arange(len(self.text))
            self.end = self.begin + 1
        text, begin, end, at = [], [], [], 0
        for m in pattern.finditer(self.text):
            a, b = m.span()
            new = put(m)
            text += [self.text[at:a], new]
            begin += [self.begin[at:a], np.full(len(new), self.begin[a])]
            end += [self.end[at:a], np.full(len(new), self.end[b - 1])]
            at = b
        if at:
            self.text = "".join([*text, self.text[at:]])
            self.begin = np.concatenate([*begin, self.begin[at:]])
            self.end = np.concatenate([*end, self.end[at:]])

    def source(self, span: Span) -> Span:
        return int(self.begin[span[0]]), int(self.end[span[1] - 1])


def _latin(text: str) -> bool:
    """Whether a text has only Latin-1 characters, of which one looks alike."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return "\xa0" not in text


def undisguised(source: str, articles: bool = False) -> Rewritten | None:
    """The text without disguises, or None if it has none.  With ``articles``,
    "un" and "une" at the ends of a spelled number aren't taken for digits."""
    text = Rewritten(source)
    if not _latin(source) and _LOOK_ALIKE.search(source):
        text.replace(_LOOK_ALIKE, lambda m: LOOK_ALIKES[m[0]])
    if not DIGIT_WORDS.keys().isdisjoint(text.text.lower().replace("-", " ").replace(",", " ").split()):
        # Two steps, so that each digit keeps the place of its own word.
        found = [m for m in _SPELLED.finditer(text.text) if not DIGIT_WORDS.keys().isdisjoint(re.split("[ ,-]+", m[0].lower()))]
        runs = [m.span() for m in found]
        inner = [(m.start() + a, m.start() + b) for m in found for a, b in [_ARTICLES.fullmatch(m[0]).span(1)]]
        text.articles = inner != runs
        runs = inner if articles else runs
        if runs:
            starts, ends = zip(*runs)
            inside = lambda m: (i := np.searchsorted(starts, m.start(), side="right") - 1) >= 0 and m.end() <= ends[i]
            digit = lambda m: "+" if m[1] else str(_ALL_DIGIT_WORDS.get(m[0].lower(), m[0]))
            text.replace(_WORD, lambda m: digit(m) if inside(m) else m[0])
    if " at " in text.text.lower() and _AT.search(text.text):
        text.replace(_AT, lambda m: "@")
    if _BRACKETED.search(text.text):
        text.replace(re.compile(rf"\x20*{_BRACKETED.pattern}\x20*", re.IGNORECASE),
                     lambda m: "@" if m[1].lower() in ("at", "arroba", "arobase") else ".")
    if " dot " in text.text.lower():
        text.replace(_DOT, lambda m: ".")
    return None if text.text == source else text


def _luhn(digits: str) -> bool:
    own = [int(d) for d in reversed(digits)]
    return (sum(own[::2]) + sum(sum(divmod(2 * d, 10)) for d in own[1::2])) % 10 == 0


def find_identifiers(text: str) -> dict[str, list[Span]]:
    """Spans of plain identifiers, leftmost first and without overlap per kind."""
    found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    if "@" in text:
        last = 0
        for m in _HOST.finditer(text):
            start = m.start()
            while start > last and text[start - 1] in _LOCAL:
                start -= 1
            if start < m.start():
                found["email"].append((start, last := m.end()))
    if not _DIGITS.search(text):
        return found
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found["ip"].append(m.span())
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found["card"].append(m.span())
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(map(m[0].count, "0123456789")) <= 15:
                found["phone"].append(m.span())
    return found


def all_identifiers(text: str, plain: dict[str, list[Span]]) -> dict[str, list[Span]]:
    """The plain identifiers and, where they leave room, the disguised ones."""
    clear = undisguised(text)
    if clear is None:
        return plain
    found = {kind: list(spans) for kind, spans in plain.items()}
    for clear in [clear, undisguised(text, articles=True)] if clear.articles else [clear]:
        for kind, spans in find_identifiers(clear.text).items() if clear else ():
            known = found[kind]
            for span in map(clear.source, spans):
                if all(span[1] <= a or b <= span[0] for a, b in known):
                    known.append(span)
    return {kind: sorted(spans) for kind, spans in found.items()}


def written(found: dict[str, list[Span]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind in KINDS for a, b in found[kind])


def find_pii(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``<id_col>, n_email, n_ip, n_card, n_phone, base_sha256, spans,
    n_disguised``, one row per document.

    The counts and the hash (of the list of spans) are of plain identifiers;
    ``spans`` lists these and the disguised ones as ``kind:start:end``, by kind
    and place, in characters with the end exclusive.  A null text counts as
    empty.  Null or repeated ids are kept as they are; further columns are
    ignored.
    """
    def find(batches):
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                plain = find_identifiers(text or "")
                found = all_identifiers(text or "", plain)
                counts = [len(plain[kind]) for kind in KINDS]
                rows.append((*counts, hashlib.sha256(written(plain).encode()).hexdigest(), written(found),
                             sum(map(len, found.values())) - sum(counts)))
            columns = list(zip(*rows)) or [()] * 7
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, f.type) for c, f in zip(columns, _FOUND))], [id_col, *_FOUND.names])

    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), *T.StructType.fromDDL(
        "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_disguised long")])
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(find, schema)


def mask_pii(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns, with every identifier in ``text_col``, plain
    or disguised, replaced by its kind in angle brackets, such as ``<email>``.

    Where identifiers overlap, the one that starts first, or is longer, names
    the whole stretch.  Null and empty texts stay as they are.
    """
    @F.arrow_udf("string")
    def masked(column: pa.Array) -> pa.Array:
        return pa.array([None if text is None else mask(text) for text in column.to_pylist()], pa.string())

    return docs.withColumn(text_col, masked(F.col(text_col)))


def mask(text: str) -> str:
    found = all_identifiers(text, find_identifiers(text))
    out, at, kind = [], 0, None
    for start, stop, kind in sorted(((a, b, k) for k in KINDS for a, b in found[k]), key=lambda s: (s[0], -s[1])):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, stop)
    return "".join([*out, text[at:]])


_FOUND = pa.schema([("n_email", pa.int64()), ("n_ip", pa.int64()), ("n_card", pa.int64()), ("n_phone", pa.int64()),
                    ("base_sha256", pa.string()), ("spans", pa.string()), ("n_disguised", pa.int64())])
