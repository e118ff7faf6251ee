"""Find personal data in texts: mail and network addresses, card and phone numbers.

Plain patterns find what is written in the usual form.  What they miss (a phone
number without a country code, ``jane (at) example dot org``) is left to a
semi-Markov conditional random field.  It doesn't label single words, but scores
whole candidate spans by features of the span as a unit: its number of digits, their
groups, the check digit, the separators, the word before it.  A span is bounded in
length, so dynamic programming finds the best choice of spans and kinds for all of
a text, among those that leave the patterns' finds alone.

The model is trained when it is first needed, in about a second, on sentences that
``training_sentences`` makes up from common ways to write such data and numbers
that only look alike.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlens.llm.tables import documents

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,begin:int,end:int,plain:boolean>>"
LEAST_DIGITS, MOST_DIGITS, MOST_TOKENS = 7, 19, 24
SENTENCES, STEPS, PENALTY = 1500, 200, 1e-3

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Where else spans can be: numbers of seven digits or more, and spelled-out at signs.
_NUMBER = re.compile(r"[+(]?[0-9](?:[ ().\[\]/-]{0,3}[0-9]){6,}+")
_AT = re.compile(r" ?@ ?| ?[\[(] ?at ?[\])] ?| at (?=[\w.-]{1,64} dot )", re.I)
_LEFT = re.compile(r"[\w.+-]{1,64}\Z")
_RIGHT = re.compile(r"[\w-]{1,63}(?:(?:\.| ?[\[(] ?dot ?[\])] ?| dot )[\w-]{1,63}){0,4}", re.I)
_TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|\s+|.", re.S)
_CUES = {
    "phone": "tel telephone phone call fax mobile cell ring whatsapp telefon appel téléphone teléfono",
    "card": "card visa mastercard amex credit debit karte carte tarjeta",
    "ip": "ip host server address addr ping from",
    "email": "mail email contact write e",
    "other": "order invoice no number id isbn ean hash version v build serial account ref page total sum code date on",
}
_CUE_OF = {word: kind for kind, words in _CUES.items() for word in words.split()}


class Span(NamedTuple):
    begin: int
    end: int


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def plain_spans(text: str) -> dict[str, list[Span]]:
    """What the patterns find of each kind, from left to right without overlaps."""
    found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    end, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > end and text[begin - 1] in _LOCAL:
            begin -= 1
        if begin < at and (domain := _DOMAIN.match(text, at)):
            end = domain.end()
            found["email"].append(Span(begin, end))
        at = text.find("@", max(at + 1, end))
    for match in _ADDRESS.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found["ip"].append(Span(*match.span()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            found["card"].append(Span(*match.span()))
    for match in _PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, match[0])) <= 15:
            found["phone"].append(Span(*match.span()))
    return found


def candidates(text: str) -> Iterator[Span]:
    """Every span that the model may choose."""
    for area in _NUMBER.finditer(text):
        tokens = [(m.start(), m.end(), m[0].isdigit()) for m in _TOKEN.finditer(text, *area.span())]
        for i, (begin, _, digit) in enumerate(tokens):
            if not digit and text[begin] not in "+(":
                continue
            digits = 0
            for start, end, digit in tokens[i:i + MOST_TOKENS]:
                digits += digit and end - start
                if digits > MOST_DIGITS:
                    break
                if digit and digits >= LEAST_DIGITS:
                    yield Span(begin, end)
    for at in _AT.finditer(text):
        left = _LEFT.search(text, max(0, at.start() - 64), at.start())
        right = _RIGHT.match(text, at.end())
        if left and right:
            yield Span(left.start(), right.end())


@lru_cache(1 << 16)
def _shape(span: str) -> tuple[float, ...]:
    """Features of a span's own text."""
    groups = re.findall("[0-9]+", span)
    digits, sizes = "".join(groups), [len(g) for g in groups]
    between = set(re.sub("[0-9]", "", span.lstrip("+(")))
    letters = any(map(str.isalpha, span))
    dotted = re.search(r"(?:\.| dot |[\[(] ?dot ?[\])])\s*[^\W\d_]{2,8}$", span, re.I)
    year = any(len(g) == 4 and g[:2] in ("19", "20") for g in groups)
    small = [g for g in groups if len(g) <= 2]
    return (
        1.0, letters, bool(letters and dotted), bool(letters and not dotted),
        not letters and len(digits) < 9, not letters and 9 <= len(digits) <= 12,
        not letters and len(digits) >= 13, not letters and luhn(digits) and len(digits) >= 13,
        len(groups) == 1, len(groups) == 2, len(groups) == 3, len(groups) == 4, len(groups) > 4,
        len(groups) > 1 and sizes[-1] == 4 and set(sizes[:-1]) <= {1, 2, 3}, len(groups) > 2 and set(sizes) == {4},
        len(groups) > 3 and set(sizes[1:]) == {2}, len(groups) == 4 and all(int(g) <= 255 for g in groups if len(g) < 9)
        and max(sizes) < 4, span[0] == "+", span[0] == "(", span[:1] == "0", span[:2] == "00",
        between <= {"."}, between == {"-"}, between == {" "}, bool(between & set("[]")), "/" in between,
        span.count("(") != span.count(")"), bool(year and len(digits) <= 8), year and len(small) >= 2,
        any(gap in span for gap in ("  ", ") (", " - ")),
    )


def features(text: str, span: Span) -> tuple[float, ...]:
    """Features of ``span`` in its place: its shape, the words before it, and what touches it."""
    before = re.findall(r"[^\W\d_]+", text[max(0, span.begin - 24):span.begin].lower())[-2:]
    cues = {_CUE_OF.get(word) for word in before}
    left, right = text[span.begin - 1:span.begin], text[span.end:span.end + 1]
    more = text[max(0, span.begin - 2):span.begin].strip()[-1:], text[span.end:span.end + 2].strip()[:1]
    return (*_shape(text[span.begin:span.end]), *(kind in cues for kind in _CUES),
            left.isalnum() or right.isalnum(), left in tuple("#$€£=-/.+_") or right in tuple("%€$=-/_+"),
            more[0].isdigit() or more[1].isdigit(), left == "(" or left == "+")


def training_sentences(n: int, seed: int) -> list[tuple[str, dict[Span, str]]]:
    """Made-up sentences, each with the personal data in it; about half have none."""
    pick = random.Random(seed)
    d = lambda k: "".join(pick.choices("0123456789", k=k))
    word = lambda: "".join(pick.choices("abcdefghilmnoprstuv", k=pick.randrange(2, 9)))

    def card(size: int) -> str:
        body = pick.choice("3456") + d(size - 2)
        digits = next(body + c for c in "0123456789" if luhn(body + c))
        gap = pick.choice([".", "/", " . ", "  "])
        return gap.join(digits[i:i + 4] for i in range(0, size, 4))

    def phone() -> str:
        gap = pick.choice([" ", "-", ".", " "])
        return pick.choice([
            f"({d(3)}) {d(3)}-{d(4)}", gap.join((d(3), d(3), d(4))), f"{d(3)}-{d(4)}", f"0{d(2)} {d(7)}",
            f"0{d(1)} " + " ".join(d(2) for _ in range(4)), f"00{d(2)} {d(2)} {d(7)}", f"0{d(3)}/{d(6)}",
            f"(0{d(2)}) {d(3)} {d(4)}"])

    def mail() -> str:
        at = pick.choice([" (at) ", "(at)", " [at] ", " at ", " @ "])
        dot = " dot " if at == " at " else pick.choice([" dot ", ".", "(dot)", " [dot] "])
        return word() + pick.choice(["", "." + word(), d(2)]) + at + word() + dot + pick.choice(["com", "org", "de", "net"])

    def address() -> str:
        return pick.choice(["[.]", " . ", "(.)"]).join(str(pick.randrange(256)) for _ in range(4))

    def lookalike() -> str:
        year = f"{pick.choice(['19', '20'])}{d(2)}"
        return pick.choice([
            f"{year}-{d(2)}-{d(2)}", f"{d(2)}.{d(2)}.{year}", f"{year}-{d(2)}-{d(2)} {d(2)}", d(pick.randrange(7, 20)), d(16),
            f"978-{d(1)}-{d(2)}-{d(6)}-{d(1)}", f"{d(1)}.{d(7)}", f"{d(2)}.{d(6)}", f"{d(1)} {d(3)} {d(3)}",
            f"{d(2)}.{d(1)}.{d(5)}.{d(3)}", f"{year}-{year}", f"{year} {year} {year}", " ".join(d(2) for _ in range(12)),
            " ".join(d(pick.randrange(1, 5)) for _ in range(9)), f"{word()} at {word()} {word()}", f"@{word()}",
            f"{word()} @ {d(2)}", f"{d(4)} {d(4)} {d(4)} {d(4)}", f"{d(4)}-{d(4)}-{d(4)}-{d(4)}", f"{d(3)} {d(3)} {d(3)}"])

    made = []
    for _ in range(n):
        kind = pick.choice([*KINDS, *KINDS[:2], "phone", "phone", *["other"] * 8])
        value = {"card": lambda: card(pick.choice([14, 15, 16, 16, 16])), "phone": phone, "email": mail, "ip": address,
                 "other": lookalike}[kind]()
        cue = pick.choice(_CUES[kind].split()) + pick.choice([" ", ": ", ". "]) if pick.random() < 0.6 else ""
        start = " ".join(word() for _ in range(pick.randrange(1, 6))) + pick.choice([" ", ", ", " "]) + cue
        text, named = start + value, {} if kind == "other" else {Span(len(start), len(start) + len(value)): kind}
        if pick.random() < 0.15:  # two in a row, which the patterns take for one
            value = pick.choice([f"+{d(2)} {d(2)} {d(7)}", f"+{d(1)} ({d(3)}) {d(3)}-{d(4)}"])
            text, named = start + value, {Span(len(start), len(start) + len(value)): "phone"}
            value = ".".join(str(pick.randrange(256)) for _ in range(4))
            named[Span(len(text) + 1, len(text) + 1 + len(value))] = "ip"
            text += " " + value
        made.append((text + pick.choice(["", ".", ",", " ", ")"]) + pick.choice(["", " " + word()]), named))
    return made


def fit(sentences: Iterable[tuple[str, dict[Span, str]]], steps: int = STEPS) -> np.ndarray:
    """Weights of each feature for each kind, by gradient ascent on the likelihood of the sentences."""
    rows, where, truth = [], [], []
    count = 0
    for text, named in sentences:
        spans = sorted(set(candidates(text)))
        if not spans:
            continue
        ends = sorted({p for span in spans for p in span})
        for span in spans:
            rows.append(features(text, span))
            where.append((count, ends.index(span.begin), ends.index(span.end)))
            truth.append([named.get(span) == kind for kind in KINDS])
        count += 1
    x, y = np.array(rows, float), np.array(truth, float)
    of, begin, end = np.array(where).T
    places = end.max() + 1
    closing = [np.flatnonzero(end == p) for p in range(places)]
    opening = [np.flatnonzero(begin == p) for p in range(places)]
    weights, mean, spread = np.zeros((x.shape[1], len(KINDS))), 0.0, 0.0
    for step in range(1, steps + 1):
        scores = x @ weights
        total = np.logaddexp.reduce(scores, axis=1)
        # Log weights of all choices of spans left and right of each place.
        left, right = np.zeros((count, places)), np.zeros((count, places))
        for p in range(1, places):
            left[:, p] = left[:, p - 1]
            np.logaddexp.at(left[:, p], of[closing[p]], left[of[closing[p]], begin[closing[p]]] + total[closing[p]])
        for p in range(places - 2, -1, -1):
            right[:, p] = right[:, p + 1]
            np.logaddexp.at(right[:, p], of[opening[p]], right[of[opening[p]], end[opening[p]]] + total[opening[p]])
        chance = np.exp(scores + (left[of, begin] + right[of, end] - left[of, -1])[:, None])
        slope = x.T @ (y - chance) / count - PENALTY * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        weights += 0.3 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return weights


@lru_cache(1)
def model() -> np.ndarray:
    return fit(training_sentences(SENTENCES, seed=1))


def choose(text: str, weights: np.ndarray, taken: Iterable[Span] = ()) -> list[tuple[Span, str]]:
    """The best choice of spans and kinds that overlap neither each other nor ``taken``."""
    taken = sorted(taken)
    longest = max((span.end - span.begin for span in taken), default=0)

    def free(span: Span) -> bool:
        near = taken[bisect_left(taken, (span.begin - longest,)):bisect_left(taken, (span.end,))]
        return all(other.end <= span.begin for other in near)

    good = []
    for spans in batched(filter(free, candidates(text)), 4096):
        scores = np.array([features(text, span) for span in spans], float) @ weights
        # Only spans that score above leaving them out can be in the best choice.
        good += [(spans[i].end, spans[i].begin, float(scores[i].max()), KINDS[scores[i].argmax()])
                 for i in np.flatnonzero(scores.max(axis=1) > 0)]
    good.sort()
    best, ends = [(0.0, None, None)], [-1]  # best score up to an end, the span chosen there, and what went before
    for end, begin, gain, kind in good:
        before = bisect_right(ends, begin) - 1
        if best[before][0] + gain > best[-1][0]:
            best.append((best[before][0] + gain, (Span(begin, end), kind), before))
            ends.append(end)
    chosen, at = [], len(best) - 1
    while at:
        chosen.append(best[at][1])
        at = best[at][2]
    return chosen[::-1]


def personal_spans(weights: np.ndarray):
    """A column function: spans of personal data in a text, by begin and kind (code points, end exclusive).

    ``plain`` says whether a pattern found the span.  NULL and empty texts have none.
    """
    kind = pa.struct([("kind", pa.string()), ("begin", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())])

    def find(text: str | None) -> list[dict]:
        if not text:
            return []
        plain = plain_spans(text)
        found = [(span.begin, KINDS.index(k), span.end, True) for k, spans in plain.items() for span in spans]
        found += [(span.begin, KINDS.index(k), span.end, False)
                  for span, k in choose(text, weights, {span for spans in plain.values() for span in spans})]
        return [{"kind": KINDS[k], "begin": begin, "end": end, "plain": is_plain}
                for begin, k, end, is_plain in sorted(found)]

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([find(text) for text in texts.to_pylist()], pa.list_(kind))
    return spans


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind, as in ``[phone]``."""
    text = F.col("text")
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(so_far: Column, span: Column) -> Column:
        gap = F.substring(text, so_far["at"] + 1, span["begin"] - so_far["at"])
        new = F.struct(F.concat(so_far["done"], gap, F.lit("["), span["kind"], F.lit("]")).alias("done"),
                       span["end"].alias("at"))
        return F.when(span["begin"] >= so_far["at"], new).otherwise(
            F.struct(so_far["done"].alias("done"), F.greatest(so_far["at"], span["end"]).alias("at")))

    clean = F.aggregate(personal_spans(model())(text), start, step,
                        lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.length(text))))
    return docs.withColumn("text", clean)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document of the corpus: plainly written personal data of each kind, and where any is.

    Spans are written ``kind:start:end``, by start and kind; ``base_sha256`` is the digest of
    those that the patterns found, ``spans`` has all.
    """
    docs = documents(spark, tables_dir).select("doc_id", personal_spans(model())("text").alias("found"))
    plain = F.filter("found", lambda s: s["plain"])
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long")
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["begin"].cast("string"), s["end"].cast("string"))), ",")
    return docs.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS),
                       F.sha2(text(plain), 256).alias("base_sha256"), text(F.col("found")).alias("spans"))
