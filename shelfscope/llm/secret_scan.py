"""Secret scanning by known formats and by sliding-window entropy.

Long unbroken strings are candidates. A window slides over each one while the counts of its
characters, and from them its Shannon entropy, are updated one character at a time. Where
the entropy is high for the string's character class, the string is reported, unless it
has the form of something harmless on the allow list.
"""

from __future__ import annotations

import re
from math import log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfscope.session import ship_package

from .texthash import blocks, byte_runs, text_bytes

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
_ASSIGN_HINT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]"""

#: Window length, and the bits per character from which a window of each class is suspicious.
WINDOW = 20
ENTROPY = {"hex": 2.9, "alphanumeric": 3.6, "base64": 3.8}

#: Strings that look random but are no secrets: UUIDs, numbers, dates.
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"[0-9+/=_-]+",
    r"\d{4}-\d\d-\d\d[0-9T:_-]*",
)

#: Letters, joined or not, with a short number at the end: words if most letter pairs are common ones.
_LETTERS = re.compile(r"[A-Za-z+/=_-]+[0-9]{0,4}")
_WORD_PAIRS = 0.75
_COMMON = {a + b for a, following in {
    "a": "bcdfgiklmnprstuvwy", "b": "abeiloruys", "c": "acehikloqrtu", "d": "adeiorsuy", "e": "abcdefgilmnoprstuvwxy",
    "f": "aefilortu", "g": "aeghilnorsu", "h": "aeilnortuy", "i": "abcdefgklmnoprstvz", "j": "aeou", "k": "aeilnosy",
    "l": "abdefiklmopstuvy", "m": "abeimopsuy", "n": "acdefgikmnostuvyz", "o": "abcdefgiklmnoprstuvwxy",
    "p": "aefhiloprstuy", "q": "u", "r": "abcdefgiklmnoprstuvy", "s": "acehiklmnopqstuwy", "t": "aehilmorstuwyz",
    "u": "abcdefgilmnprstxz", "v": "aeior", "w": "aehinors", "x": "aceiptu", "y": "acelmnoprst", "z": "aeilouz",
}.items() for b in following}


def _table(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters.encode())] = True
    return table


_DIGITS, _UPPER, _LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_HEX, _CAPITAL = _table(_DIGITS + "abcdef"), _table(_DIGITS + _UPPER)
_CANDIDATE = _table(_DIGITS + _UPPER + _LOWER + "+/=_-")


def character_class(text: str) -> str:
    if re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", text):
        return "hex"
    return "alphanumeric" if text.isalnum() else "base64"


def reads_like_words(text: str) -> bool:
    """Whether a string of letters has the letter pairs of words; a capital after a small letter makes none."""
    if not _LETTERS.fullmatch(text):
        return False
    pairs = [a + b for a, b in zip(text, text[1:]) if a.isalpha() and b.isalpha()]
    common = sum(x.lower() in _COMMON and not (x[0].islower() and x[1].isupper()) for x in pairs)
    return common >= _WORD_PAIRS * len(pairs) > 0


def highest_entropy(text: str, window: int = WINDOW) -> float:
    """The largest Shannon entropy, in bits per character, of any window of ``text``."""
    size = min(window, len(text))
    counts: dict[str, int] = {}
    weight = 0.0  # the sum of c * log2(c) over the window's counts

    def change(character: str, by: int) -> float:
        old = counts.get(character, 0)
        counts[character] = new = old + by
        return (new * log2(new) if new else 0.0) - (old * log2(old) if old else 0.0)

    for character in text[:size]:
        weight += change(character, 1)
    least = weight
    for gone, come in zip(text, text[size:]):
        weight += change(gone, -1) + change(come, 1)
        least = min(least, weight)
    return log2(size) - least / size if size else 0.0


def _scan(columns: list[str], at: int, allowed: re.Pattern, limits: dict[str, float]):
    def long_runs(data, offsets, table, least):
        starts, ends = byte_runs(data, offsets, table)
        chosen = ends - starts >= least
        return starts[chosen], ends[chosen]

    def work(batches):
        for batch in batches:
            for part in blocks(batch, columns[at]):
                data, offsets = text_bytes(part.column(at))
                found: list[list[tuple[int, int, int, str]]] = [[] for _ in range(part.num_rows)]
                spans = []  # in bytes of the block: (start, end, order of the kind, kind)
                for start, end in zip(*long_runs(data, offsets, _HEX, 24)):
                    spans.append((start, end, 2, "hex"))
                for start, end in zip(*long_runs(data, offsets, _CAPITAL, 20)):
                    begin = data[start:end].tobytes().find(b"AKIA")
                    if begin >= 0 and end - start - begin >= 20:
                        spans.append((start + begin, end, 1, "access"))
                for start, end in zip(*long_runs(data, offsets, _CANDIDATE, WINDOW)):
                    text = data[start:end].tobytes().decode()
                    if (not allowed.fullmatch(text) and highest_entropy(text) >= limits[character_class(text)]
                            and not reads_like_words(text)):
                        spans.append((start, end, 3, "entropy"))
                if spans:
                    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                    for start, end, order, kind in spans:
                        row = int(np.searchsorted(offsets, start, side="right")) - 1
                        base = characters[offsets[row]]
                        found[row].append((int(characters[start] - base), int(characters[end] - base), order, kind))
                hinted = pc.match_substring_regex(part.column(at), _ASSIGN_HINT).fill_null(False)
                for row in np.flatnonzero(hinted.to_numpy(zero_copy_only=False)):
                    for match in ASSIGN.finditer(part.column(at)[int(row)].as_py()):
                        if len(match[2]) >= 6:
                            found[row].append((*match.span(), 0, "assign"))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([_ordered(x) for x in found], _SPANS)], names=[*columns, "secrets"])
    return work


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _ordered(spans: list[tuple[int, int, int, str]]) -> list[dict]:
    """Spans by start, then kind; an entropy span inside known formats adds nothing."""
    known = [x for x in spans if x[2] < 3]
    spans = known + [x for x in spans if x[2] == 3 and not any(k[0] < x[1] and x[0] < k[1] for k in known)]
    return [{"kind": kind, "start": start, "end": end}
            for start, end, _, kind in sorted(spans, key=lambda x: (x[0], x[2]))]


def find_secrets(docs: DataFrame, text_column: str = "text", allowed: tuple[str, ...] = ALLOWED,
                 entropy: dict[str, float] | None = None) -> DataFrame:
    """Add ``secrets``: kind, start and end (in characters) of each secret in a text.

    Kinds are ``assign`` (a value given to a password, secret, token or key), ``access``
    (access key ids), ``hex`` (24 or more hexadecimal digits) and ``entropy``. ``allowed``
    holds patterns of whole strings that high entropy does not make suspicious; they never
    suppress the first three kinds, and neither do strings that read like words. A null or empty text has no secrets.
    An input column named like the result is replaced.
    """
    docs = docs.drop("secrets")
    ship_package(docs.sparkSession)
    names = docs.columns
    columns = [f"c{i}" for i in range(len(names))]
    schema = ", ".join(f"{c} {f.dataType.simpleString()}" for c, f in zip(columns, docs.schema))
    pattern = re.compile("|".join(f"(?:{x})" for x in allowed) or r"(?!)")
    scan = _scan(columns, names.index(text_column), pattern, ENTROPY | (entropy or {}))
    return docs.toDF(*columns).mapInArrow(
        scan, schema + ", secrets array<struct<kind:string,start:bigint,end:bigint>>").toDF(*names, "secrets")
