"""Finding personal data: e-mail and IP addresses, payment cards and phone numbers.

Plain forms are found by rules.  A character tagger, trained on what the rules
find and on rewritten copies of it, adds forms that the rules don't know, such as
"name (at) example (dot) com" or a phone number without its plus sign.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelake.llm.sequence_tagger import Tagger, encode, input_numbers
from tidelake.llm.tables import stored
from tidelake.llm.words import pieces

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

# The tagger learns from windows of this many characters.
WINDOW = 96
# It reads whole texts in pieces of this many characters, each sharing so many with the next.
PIECE, SHARED = 240, 48
# Context before a span in the windows that the tagger learns from.
AROUND = 40
# Windows with spans and windows without that the tagger is fitted on, and its steps.
MOST_WINDOWS, STEPS = 3000, 350
# The labels of an added span must be this likely on average.
LEAST_CHANCE = 0.9

_EMAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_EMAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never begins inside a run of digits, so looking behind only saves time.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Every span that the rules find has a digit or an @.
_MARK = re.compile("[0-9@]+")
_AT = r"[\x20]?[\x20(\[{]at[\x20)\]}][\x20]?"
_DOT = r"[\x20]?[\x20(\[{]dot[\x20)\]}][\x20]?"


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    # A number of more than three digits that still fits has leading zeros.
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or "0") <= 255 for part in re.findall("[0-9]+", text))


def _is_card(text: str) -> bool:
    digits = _digits(text)
    if not 13 <= len(digits) <= 19:
        return False
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(_digits(text)) <= 15


def plain_spans(text: str) -> list[Span]:
    """What the rules find, by kind and start: per kind the leftmost matches that don't overlap, less those of impossible values."""
    found, at, done = [], text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _EMAIL_NAME:
            start -= 1
        host = _EMAIL_HOST.match(text, at + 1) if start < at else None
        if host:
            found.append(("email", start, host.end()))
            done = host.end()
        else:
            done = at + 1
        at = text.find("@", done)
    for kind, pattern, fits in (("ip", _IP, _is_ip), ("card", _CARD, _is_card), ("phone", _PHONE, _is_phone)):
        found += [(kind, *m.span()) for m in pattern.finditer(text) if fits(m[0])]
    return found


def _possible(kind: str, text: str) -> bool:
    """Whether what the tagger took for a span can be one: the same values as by rule, in freer forms."""
    if kind == "email":
        text = re.sub(_DOT, ".", re.sub(_AT, "@", text))
        return bool(re.fullmatch(r"[\w.%+-]+@[\w-]+(\.[\w-]+)+", text))
    if not text[0].isascii() or re.search(r"[^0-9\x20()\[\]{}./+\-dot]", text):
        return False
    if kind == "ip":
        return len(re.findall("[0-9]+", text)) == 4 and _is_ip(text)
    return _is_card(text) if kind == "card" else _is_phone(text) and not _is_card(text)


def _rewritten(kind: str, text: str, draw: random.Random) -> str:
    """The same address or number in a form that the rules miss."""
    if kind == "email":
        at, dot = draw.choice([(" at ", " dot "), (" (at) ", " (dot) "), ("[at]", "[dot]"), (" [at] ", "."), ("(at)", ".")])
        name, host = text.split("@")
        return name + at + host.replace(".", dot)
    if kind == "ip":
        return text.replace(".", draw.choice(["[.]", "(.)", " . ", "[dot]"]))
    digits = _digits(text)
    if kind == "card":
        return draw.choice([".", "/", " - "]).join(digits[k: k + 4] for k in range(0, len(digits), 4))
    area, first, last = digits[-10:-7], digits[-7:-4], digits[-4:]
    return draw.choice([f"({area}) {first}-{last}", f"{area}-{first}-{last}", f"{area}.{first}.{last}", f"00{digits[:-10]} {area} {first} {last}", f"{digits[:-10]}-{area}-{first}-{last}"])


def _harmless(draw: random.Random) -> str:
    """A number that is no personal data: a time, a measure, an amount, a version or a key."""
    n = draw.getrandbits(60)
    return draw.choice([
        f"20{n % 30:02}-{n % 12 + 1:02}-{n % 28 + 1:02} {n % 24:02}:{n % 60:02}:{n // 60 % 60:02}", f"{n % 28 + 1:02}.{n % 12 + 1:02}.20{n % 30:02}", f"{n % 1000}.{n // 7 % 10**9}",
        f"{n % 10**10:,}", f"{n % 9}.{n // 9 % 20}.{n // 99 % 30}", f"{n:x}", str(n % 10 ** draw.randint(1, 20)), f"{n % 2000}-{n // 7 % 2000}"])


def _sampled(docs: DataFrame) -> tuple[list[str], list[str]]:
    """Windows around plain spans, and around other digits, chosen by a hash of their text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            rows = []
            for value in piece.column("text"):
                text = value.as_py() or ""
                if not _MARK.search(text):
                    continue
                spans = plain_spans(text)
                rows += [(True, text[max(0, a - AROUND): a + WINDOW - AROUND]) for _, a, _ in spans]
                other = next((m.start() for m in _MARK.finditer(text) if not any(a - WINDOW < m.start() < b + WINDOW for _, a, b in spans)), None)
                if other is not None:
                    rows.append((False, text[max(0, other - AROUND): other + WINDOW - AROUND]))
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.bool_()), pa.array([r[1] for r in rows], pa.string())], ["found", "text"])

    # Stored, so that both choices share one reading of the texts.
    windows = stored(docs.mapInArrow(run, "found boolean, text string").distinct(), "tagger-windows")
    return tuple([r.text for r in windows.where(F.col("found") == found).orderBy(F.xxhash64("text"), "text").limit(MOST_WINDOWS).collect()] for found in (True, False))


def train(docs: DataFrame, text_col: str = "text", seed: int = 42) -> Tagger | None:
    """Fit the tagger on at most ``2 * MOST_WINDOWS`` windows of the texts; None if the rules find nothing to learn from.

    Each window is learned as it is and with its span rewritten; windows whose
    span is replaced by a harmless number teach what to leave alone.
    """
    found, others = _sampled(docs.select(F.col(text_col).alias("text")))
    if not found:
        return None
    draw, texts, labels = random.Random(seed), [], []

    def add(text: str, spans: list[Span]) -> None:
        own = np.zeros(WINDOW, np.int64)
        for kind, a, b in spans:
            own[a:b] = 2 * KINDS.index(kind) + 2
            own[a:a + 1] -= 1
        texts.append(text[:WINDOW])
        labels.append(own)

    for text in found:
        spans = plain_spans(text)
        add(text, spans)
        for kind, a, b in spans:
            if text[b:] and not any(x != (kind, a, b) and x[1] < b and a < x[2] for x in spans):
                new = _rewritten(kind, text[a:b], draw)
                # What stands further on in the window would have to move; cut it off instead.
                before = [s for s in spans if s[2] <= a]
                rest = text[b: min([len(text), *(s[1] for s in spans if s[1] >= b)])]
                add(text[:a] + new + rest, [*before, (kind, a, a + len(new))])
                add(text[:a] + _harmless(draw) + rest, before)
    for text in others:
        add(text, [])
    tagger = Tagger.new(2 * len(KINDS) + 1, seed=seed)
    tagger.fit(encode(texts, WINDOW), np.stack(labels), STEPS, seed=seed)
    return tagger


def tagged_spans(texts: list[str], tagger: Tagger, batch: int = 512) -> list[list[Span]]:
    """What the tagger finds in each text, all of which it reads.

    Where pieces overlap, the same span may be found twice, or in part at an
    edge; of spans that overlap, the one furthest from the edges of its piece
    stays, whichever piece found it.
    """
    step = PIECE - SHARED
    # All texts in a row, each followed by zeros, and where the pieces of each begin.
    gap = np.zeros(PIECE, np.uint8)
    row = np.concatenate([gap, *(part for text in texts for part in (input_numbers(text).astype(np.uint8), gap))])
    sizes = np.array([len(text) for text in texts], np.int64)
    counts = np.where(sizes > 0, np.maximum(-(-(sizes - SHARED) // step), 1), 0)
    owner = np.repeat(np.arange(len(texts)), counts)
    places = step * (np.arange(len(owner)) - np.repeat(counts.cumsum() - counts, counts))
    begins = places + (sizes + PIECE).cumsum()[owner] - sizes[owner]
    found: list[list[tuple[int, str, int, int]]] = [[] for _ in texts]
    for low in range(0, len(owner), batch):
        tagged, paths, chances = tagger.find(row[begins[low: low + batch, None] + np.arange(PIECE)])
        for k, at, path, chance in zip(owner[low + tagged].tolist(), places[low + tagged].tolist(), paths, chances, strict=True):
            size, a = min(PIECE, len(texts[k]) - at), 0
            while a < size:
                kind = (path[a] - 1) // 2
                b = a + 1
                if path[a]:
                    while b < size and path[b] == 2 * kind + 2:
                        b += 1
                    if chance[a:b].mean() >= LEAST_CHANCE:
                        inner = min(a if at else PIECE, PIECE - b if at + size < len(texts[k]) else PIECE)
                        found[k].append((inner, KINDS[kind], at + a, at + b))
                a = b
    out = []
    for text, spans in zip(texts, found, strict=True):
        kept: list[Span] = []
        for _, kind, a, b in sorted(spans, key=lambda s: (-s[0], s[2])):
            if _possible(kind, text[a:b]) and not any(a < y and x < b for _, x, y in kept):
                kept.append((kind, a, b))
        out.append(kept)
    return out


def find_personal_data(docs: DataFrame, tagger: Tagger | None, text_col: str = "text", rules_col: str = "plain_spans", all_col: str = "spans") -> DataFrame:
    """Add the spans that the rules find, and these with what the tagger adds, to every row.

    Both columns are arrays of (kind, start, end), ordered by kind as in ``KINDS``
    and start, in code points with the end exclusive.  A span of the tagger that
    touches one of the rules is left out.  Null and empty texts have none;
    repeated rows stay repeated, and all other columns stay as they are.
    """
    kind = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    names = [c for c in docs.columns if c not in (rules_col, all_col)]

    def listed(spans: list[Span]) -> list[dict]:
        return [{"kind": k, "start": a, "end": b} for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text_col):
            texts = [x.as_py() or "" for x in piece.column(text_col)]
            plain = [plain_spans(t) if _MARK.search(t) else [] for t in texts]
            added = tagged_spans(texts, tagger) if tagger else [[] for _ in texts]
            both = [own + [s for s in more if not any(s[1] < b and a < s[2] for _, a, b in own)] for own, more in zip(plain, added, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(piece.column(c) for c in names), pa.array([listed(s) for s in plain], arrow), pa.array([listed(s) for s in both], arrow)], [*names, rules_col, all_col])

    schema = T.StructType([*docs.select(*names).schema, T.StructField(rules_col, kind), T.StructField(all_col, kind)])
    return docs.select(*names).mapInArrow(run, schema)
