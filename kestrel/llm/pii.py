"""Finds e-mail addresses, IP addresses, payment cards and phone numbers in texts.

Patterns with checks (Luhn, number ranges, digit counts) find the plain cases. A character
tagger then reads the surroundings of every digit, at-sign and spelled-out sign again. It is
trained on the pattern spans and on the same values written in other ways: phone numbers
without a country code, cards with other separators or next to other numbers, and addresses
with masked signs. What it finds is added if it passes looser checks of its kind and overlaps
no pattern span.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from kestrel.llm.char_tagger import WINDOW, CharTagger, char_numbers
from kestrel.llm.frames import field_type, slices, texts

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # kind, start, end

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is tried from its first digit only: if that fails, so do the others.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TELLING = re.compile(r"[0-9@]")
# Signs spelled out: "(at)", "[dot]", " dot ".
_SPELLED = re.compile(r"at(?=[\])])|dot(?=[\]) ])")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    for domain in _DOMAIN.finditer(text):
        before = text[free : domain.start()]
        start = free + len(before.rstrip(_LOCAL))
        if start < domain.start():
            yield start, domain.end()
            free = domain.end()


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def _luhn(digits: list[int]) -> bool:
    doubled = [2 * d - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def passes(kind: int, found: str) -> bool:
    """Whether a match of a kind's pattern is a possible value."""
    if kind == 1:
        return all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in found.split("."))
    digits = _digits(found) if kind else []
    return kind == 0 or (13 <= len(digits) <= 19 and _luhn(digits) if kind == 2 else 9 <= len(digits) <= 15)


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by kind and start."""
    if not _TELLING.search(text):
        return []
    spans = [(0, start, end) for start, end in _emails(text)]
    for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
        spans += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if passes(kind, m[0])]
    return spans


def tagged_spans(tags: np.ndarray) -> list[Span]:
    """The spans that a sequence of tags marks."""
    kinds = (tags + 1) // 2
    starts = np.flatnonzero((kinds > 0) & ((tags % 2 == 1) | (np.append(0, kinds[:-1]) != kinds)))
    changes = np.flatnonzero(np.append(kinds[1:] != kinds[:-1], True)) + 1
    limits = np.minimum(changes[np.searchsorted(changes, starts, "right")], np.append(starts[1:], len(tags)))
    return [(int(kinds[a]) - 1, int(a), int(b)) for a, b in zip(starts, limits, strict=True)]


_AT = re.compile(r" ?(?:\(at\)|\[at\]|@) ?| at (?=[A-Za-z0-9-]+ dot )")
_DOT = re.compile(r" ?(?:\(dot\)|\[dot\]|\(\.\)|\[\.\]) ?| dot | \. ")
_MORE_DOMAIN = re.compile(r"(?:(?:\.| ?(?:\(dot\)|\[dot\]|\(\.\)|\[\.\]) ?| dot )[A-Za-z0-9-]*[A-Za-z0-9])+")
_LOOSE = (
    re.compile(rf"[{re.escape(_LOCAL)}]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{{2,}}"),
    re.compile(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"),
    re.compile(r"[0-9]+(?:[ ._/-]{1,3}[0-9]+)*"),
    re.compile(r"(?![0-9]{4}-[0-9]{2}-[0-9]{2})(?:\+|\()?[0-9]{1,5}(?:[ ()./-]{1,3}[0-9]{2,8})+"),
)
_MAYBE = re.compile(r"[+(]?[0-9]++(?:[] ()[._/-]{1,3}[0-9]++)*+|(?<!\S)\S* ?(?:@|[(\[]at[)\]]| at (?=\S+ dot )) ?\S+(?: ?(?:[(\[]dot[)\]]| dot ) ?\S+)*")
# What makes a span a part of a longer word or number.
_JOINED_BEFORE = re.compile(r"(?:\w|[0-9][./_-])\Z")
_JOINED_AFTER = re.compile(r"\w|[./_-][0-9]")


def loosely_passes(kind: int, found: str) -> bool:
    """Whether a tagged text is a possible value of its kind, in whatever way it is written."""
    if kind < 2:
        found = _DOT.sub(".", _AT.sub("@", found))
    return bool(_LOOSE[kind].fullmatch(found)) and passes(kind, found)


def whole_value(kind: int, text: str, start: int, end: int) -> tuple[int, int]:
    """A tagged span moved to the ends of the words or numbers that it begins and ends in."""
    inner = _LOCAL if kind == 0 else "0123456789"
    while start < end and text[start] not in inner and not (kind == 3 and text[start] in "+("):
        start += 1
    while start < end and text[end - 1] not in inner[:62]:
        end -= 1
    while 0 < start < end and text[start - 1] in inner:
        start -= 1
    while start < end < len(text) and text[end] in inner[:62]:
        end += 1
    if kind == 0 and (more := _MORE_DOMAIN.match(text, end)):
        end = more.end()
    if kind == 3 and start and text[start - 1] in "+(":
        start -= 1
    return start, end


def added_spans(text: str, base: list[Span], tagger: CharTagger) -> list[Span]:
    """What the tagger finds beyond ``base``."""
    telling = np.array([m.start() for signs in (_TELLING, _SPELLED) for m in signs.finditer(text)], np.int64)
    taken = [(start, end) for _, start, end in base]
    added = []
    for kind, *tagged in tagged_spans(tagger.tag(char_numbers(text), telling)):
        start, end = whole_value(kind, text, *tagged)
        apart = not (_JOINED_BEFORE.search(text[max(0, start - 2) : start]) or _JOINED_AFTER.match(text, end))
        if apart and loosely_passes(kind, text[start:end]) and all(end <= a or b <= start for a, b in taken):
            added.append((kind, start, end))
            taken.append((start, end))
    return added


# Written in other ways for training, besides the values that the patterns find. Reserved for examples.
_EXAMPLES = ("jo.doe@mail.example.com", "192.0.2.146", "4111111111111111", "+1 (202) 555-0143")


def rewritten(kind: int, value: str, chance: np.random.Generator) -> tuple[str, str, str]:
    """``value`` in a way that its pattern misses, between what stands before and after it."""

    def one_of(*ways: str) -> str:
        return ways[chance.integers(len(ways))]

    if kind == 0:
        # Other letters, so that the shape is learnt and not the providers that these texts name.
        name, domain = (re.sub("[a-z]", lambda _: chr(97 + chance.integers(26)), part) for part in value.split("@", 1))
        domain = domain.rsplit(".", chance.integers(1, 3))[0] + one_of(".com", ".org", ".net", ".de", ".fr", ".io", ".co.uk")
        at, dot = one_of(" @ |.", "(at)|.", " (at) |.", "[at]|.", " [at] | [dot] ", "(at)|(dot)", " at | dot ", "@|[.]").split("|")
        return "", name + at + domain.replace(".", dot), ""
    if kind == 1:
        return "", value.replace(".", one_of("[.]", "(.)", " . ")), ""
    digits = "".join(str(d) for d in chance.integers(0, 10, len(_digits(value))))
    if kind == 2:
        between = one_of(".", "/", "_", "  ", " - ", " ", "-", "")
        card = between.join(digits[k : k + 4] for k in range(0, len(digits), 4))
        if between in ("", " ", "-"):  # found by the pattern unless another number is next to it
            other = str(chance.integers(1, 10 ** chance.integers(1, 5)))
            return (f"{other} ", card, "") if chance.random() < 0.5 else ("", card, f" {other}")
        return "", card, ""
    area, middle, last = digits[-10:-7], digits[-7:-4], digits[-4:]
    first = one_of(f"({area}) ", f"({area})", f"{area}-", f"{area}.", f"{area} ", f"{area}/", f"001 {area} ", f"1-{area}-")
    return "", f"{first}{middle}{first[-1] if first[-1] in '-. ' and '(' not in first else '-'}{last}", ""


def other_number(chance: np.random.Generator) -> str:
    """A number that is no personal data: a time, an amount, a count, a version or an identifier."""
    a, b, c = (int(n) for n in chance.integers(10, 60, 3))
    long = "".join(str(d) for d in chance.integers(0, 10, chance.integers(5, 20)))
    ways = (f"20{a}-0{b % 9 + 1}-{b % 18 + 10} {a % 24}:{b}:{c}", f"{a},{b}0,{c}5.{b}", f"{a}.{b % 10}.{c}", f"{a} {b} {c}", long, f"{a}/{b}")
    return ways[chance.integers(len(ways))]


def _marks(length: int, spans: list[Span]) -> np.ndarray:
    marks = np.zeros(length + WINDOW, np.int64)
    for kind, start, end in spans:
        marks[start:end] = 2 * kind + 2
        marks[start] = 2 * kind + 1
    return marks


def _unsure(text: str, spans: list[Span]) -> Iterator[tuple[int, int]]:
    """What may be a value that no pattern finds: training must not take it for other text, so it is left out."""
    for found in _MAYBE.finditer(text):
        number = found[0][0] in "+(0123456789"
        if number and (found[0].isdecimal() or (len(_digits(found[0])) < 9 and ".]" not in found[0] and ".)" not in found[0])):
            continue
        if all(found.end() <= start or end <= found.start() for _, start, end in spans):
            yield found.span()


def train_tagger(df: DataFrame, documents: int = 300, windows: int = 1500) -> CharTagger | None:
    """A tagger fitted to up to ``documents`` texts (id, text), chosen by a hash of their id.

    It learns from up to ``windows`` pieces of these texts with their pattern spans, and from as many with
    values written in other ways, or some other number, put between their words. None when no text has a
    digit or sign to look at.
    """
    telling = df.filter(F.col("text").rlike(f"[0-9]{{3}}|@|{_SPELLED.pattern}") & (F.char_length("text") < 20_000))
    rows = telling.select(F.xxhash64("id", F.lit(11)).alias("order"), "text").orderBy("order", "text").limit(documents)
    values: list[list[str]] = [[example] for example in _EXAMPLES]
    pieces = []
    for row in rows.collect():
        spans = pattern_spans(row.text)
        for kind, start, end in spans:
            values[kind].append(row.text[start:end])
        marks, kept = _marks(len(row.text), spans), np.ones(len(row.text) + WINDOW, bool)
        for start, end in _unsure(row.text, spans):
            kept[start:end] = False
        read, marks = np.append(char_numbers(row.text), np.full(WINDOW, 129))[kept], marks[kept]
        moved = np.cumsum(kept) - 1
        for place in sorted({int(moved[m.start()]) // 40 for signs in (_TELLING, _SPELLED) for m in signs.finditer(row.text)}):
            at = max(0, min(place * 40 - 30, len(read) - WINDOW))
            pieces.append((read[at : at + WINDOW], marks[at : at + WINDOW]))
    if not pieces:
        return None
    chance = np.random.default_rng(1)
    chosen = [pieces[k] for k in chance.permutation(len(pieces))[:windows]]
    for k in range(windows):
        symbols, tags = chosen[k % len(chosen)]
        for kind in chance.choice(len(KINDS) + 1, 2, replace=False):
            if kind < len(KINDS):
                before, value, after = rewritten(kind, values[kind][chance.integers(len(values[kind]))], chance)
            else:
                before, value, after = other_number(chance), "", ""
            put = before + value + after + ("", "", ".", ",")[chance.integers(4)] + " "
            new = _marks(len(put), [(kind, len(before), len(before) + len(value))] if value else [])[: len(put)]
            gaps = np.flatnonzero((symbols == 32) & (tags == 0))
            at = int(chance.choice(gaps)) + 1 if len(gaps) else 0
            start = max(0, at + len(put) - WINDOW)  # so that all of the value is in the window
            symbols = np.concatenate([symbols[:at], char_numbers(put), symbols[at:]])[start : start + WINDOW]
            tags = np.concatenate([tags[:at], new, tags[at:]])[start : start + WINDOW]
        chosen.append((symbols, tags))
    tagger = CharTagger(len(KINDS))
    tagger.train(*(np.array(side) for side in zip(*chosen, strict=True)))
    return tagger


def personal_data(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id column, ``base`` and ``added``, arrays of (kind, start, end).

    Positions count code points, ``end`` is exclusive; spans are ordered by kind as in ``KINDS``, then start.
    Null and empty texts have none. ``base`` is what the patterns find, ``added`` what only the tagger finds.
    """
    source = texts(df, id_col, text_col)
    tagger = train_tagger(source)
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, held in slices(batches):
            base = [pattern_spans(text) for text in held]
            more = [
                added_spans(text, spans, tagger) if tagger and (_TELLING.search(text) or _SPELLED.search(text)) else []
                for text, spans in zip(held, base, strict=True)
            ]
            columns = [
                pa.array([[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in sorted(spans)] for spans in rows], span)
                for rows in (base, more)
            ]
            yield pa.RecordBatch.from_arrays([ids, *columns], names=[id_col, "base", "added"])

    spans = "array<struct<kind:string,start:bigint,end:bigint>>"
    return source.mapInArrow(found, f"`{id_col}` {field_type(source, 'id')}, base {spans}, added {spans}")
