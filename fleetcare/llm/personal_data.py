"""Personal data in texts: labelers vote on candidate spans, and a model weighs the votes.

Spans that fit the strict form of their kind always count.  Looser candidates (a phone number
without its country code, an address written with "(at)", a short card number, an address of
IP version 6, a long run of letters and digits that may be a secret such as a password or key) are judged by what three labelers say of them: the form (checksums, ranges), a
gazetteer (card issuers, country codes, top-level domains) and the context (cue words before
the span).  Expectation-maximisation over the votes of all candidates in the corpus
estimates how far each labeler can be trusted; its soft labels train the span classifier, a
logistic regression, that decides on the loose candidates.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcare.llm.runtime import prepare

KINDS = ("email", "ip", "card", "phone", "secret")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Patterns that begin with a plain set of characters let the search skip all others, so what must not
# come before a match is checked after its first character.  A match of the next two always ends where
# its run of digits does, so starting inside a run of digits is of no use.
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?<![0-9]{2})(?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
LOOSE_PHONE = re.compile(r"[(0-9](?<![\w+.-][(0-9])(?:(?<=\()[0-9]{2,4}\) ?|(?<=[0-9])[0-9]{1,3}[ .-])"
                         r"[0-9]{3,4}[ .-][0-9]{3,4}(?![\w.-])")
LOOSE_EMAIL = re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64} ?[(\[]at[)\]] ?[A-Za-z0-9-]+(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]+)+")
LOOSE_IP = re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![\w:])")
DIGITS = "0123456789"
SECRET_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_/+-")
# A run of these characters from its first digit on.
SECRET_REST = re.compile(r"[0-9][A-Za-z0-9_/+-]*+")
LOOSE_SECRET = re.compile(r"(?<![\w/+.-])(?=[A-Za-z_/+-]*+[0-9])(?=[0-9_/+-]*+[A-Za-z])[A-Za-z0-9_/+-]{16,}+={0,2}+(?!\w|\.\w|@)")
# Beginnings of keys that well-known services give out.
SECRET_STARTS = ("AKIA", "AIza", "eyJ", "ghp_", "glpat-", "sk-", "sk_live_", "xoxb-")
TOP_DOMAINS = frozenset("com org net edu gov int io info biz de fr es uk it nl eu ch at be pl us ca".split())
COUNTRY_CODES = ("1", "30", "31", "32", "33", "34", "39", "41", "43", "44", "48", "49", "52", "55", "61", "81", "86", "91")
CARD_ISSUERS = ("34", "35", "36", "37", "38", "4", "51", "52", "53", "54", "55", "60", "62", "65")
CUES = {
    "email": re.compile(r"mail|contact|write|correo|courriel", re.I),
    "ip": re.compile(r"\bip\b|address|host|server|adresse|login", re.I),
    "card": re.compile(r"card|visa|credit|payment|karte|carte|tarjeta", re.I),
    "phone": re.compile(r"phone|\btel|call|mobile|fax|telefon|teléfono|téléphone|handy", re.I),
    "secret": re.compile(r"token|secret|passw|pwd|credential|bearer|api.?key|access.?key|private.?key", re.I),
}
AGAINST = re.compile(r"version|isbn|order|invoice|serial|total|page|figure|section|release|commit|checksum|digest", re.I)
SPANS = "array<struct<kind: int, start: int, end: int, strict: boolean, votes: int>>"


def luhn(digits: str) -> bool:
    """The card checksum: every second digit from the right doubled, digits summed."""
    odd, even = digits[::-1][::2], digits[::-1][1::2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(digit), 10)) for digit in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _secrets(text: str) -> Iterator[tuple[int, int]]:
    """Places of LOOSE_SECRET, looked for only around digits, as each secret has one."""
    for rest in SECRET_REST.finditer(text):
        start = rest.start()
        while start and text[start - 1] in SECRET_CHARS:
            start -= 1
        found = LOOSE_SECRET.match(text, start) if rest.end() - start >= 16 else None
        if found:
            yield found.span()


def _votes(kind: int, text: str, start: int, end: int, strict: bool) -> int:
    """Votes of form, gazetteer and context, each 0 against, 1 silent, 2 for, as one number."""
    span = text[start:end]
    digits = "".join(char for char in span if "0" <= char <= "9")
    name, before = KINDS[kind], text[max(0, start - 40):start]
    if name == "email":
        form, listed = 2, span.rsplit(".", 1)[-1].strip(")] ").lower() in TOP_DOMAINS
    elif name == "ip":
        form, listed = 2 if ":" in span or not span.startswith("0") else 0, False
    elif name == "card":
        form, listed = 2 if luhn(digits) else 0, digits.startswith(CARD_ISSUERS)
    elif name == "secret":
        # Keys use many characters; identifiers and separators few.
        form, listed = 2 if len(set(span)) >= 10 and len(digits) >= 4 else 0, span.startswith(SECRET_STARTS)
    else:
        form, listed = 2 if 10 <= len(digits) <= 15 else 1 if len(digits) >= 8 else 0, span[0] == "+" and digits.startswith(COUNTRY_CODES)
    context = 2 if CUES[name].search(before) else 0 if AGAINST.search(before) else 1
    return ((kind * 2 + strict) * 3 + form) * 9 + (2 if listed else 1) * 3 + context


def candidates(text: str) -> list[tuple[int, int, int, bool, int]]:
    """(kind, start, end, strict, votes) of a text in code points, by kind and start."""
    strict: list[tuple[int, int, int]] = [(0, *span) for span in _emails(text)]
    with_digits = text if any(digit in text for digit in DIGITS) else ""
    loose = [(4, *span) for span in _secrets(with_digits)]
    for found in IP.finditer(with_digits):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in found[0].split(".")):
            strict.append((1, *found.span()))
    for found in CARD.finditer(with_digits):
        digits = found[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            strict.append((2, *found.span()))
        elif 13 <= len(digits) <= 15:
            loose.append((2, *found.span()))
    for found in PHONE.finditer(text):
        if 8 <= sum("0" <= char <= "9" for char in found[0]) <= 15:
            strict.append((3, *found.span()))
    loose += [(3, *found.span()) for found in LOOSE_PHONE.finditer(with_digits)]
    if "at)" in text or "at]" in text:
        loose += [(0, *found.span()) for found in LOOSE_EMAIL.finditer(text)]
    if text.count(":") >= 7:
        loose += [(1, *found.span()) for found in LOOSE_IP.finditer(text)]
    begins = sorted(start for _, start, _ in strict)
    reached = [0, *accumulate((end for _, _, end in sorted(strict, key=lambda span: span[1])), max)]
    spans, done = [(kind, start, end, True) for kind, start, end in strict], 0
    for kind, start, end in sorted(loose, key=lambda span: span[1]):
        # Free of the loose spans before it, and of all strict ones that begin before its end.
        # Only a secret may hold one, such as sixteen digits that happen to pass for a card.
        if start >= done and (kind == 4 or start >= reached[bisect_left(begins, end)]):
            done = end
            spans.append((kind, start, end, False))
    return [(*span, _votes(*(span[0], text, *span[1:]))) for span in sorted(spans)]


@dataclass(frozen=True)
class SpanModel:
    """Codes of votes on loose candidates that the classifier takes for personal data."""
    accepted: frozenset[int]


def _aggregate(codes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Chance that candidates with each code are personal data, by expectation-maximisation.

    Labelers are taken to be better than chance: a vote at least doubles the odds for what it
    says, and silence says nothing.  Three in ten candidates are taken for personal data before
    any vote, so one vote alone is not enough unless the corpus shows that it can be trusted.
    """
    votes = np.stack([codes // 27 % 2 + 1, codes // 9 % 3, codes // 3 % 3, codes % 3], axis=1)
    chance = np.clip((votes - 1).sum(axis=1) * 0.25 + 0.4, 0.05, 0.95)
    for _ in range(rounds):
        odds = np.full(len(codes), np.log(0.3 / 0.7))
        for labeler in range(votes.shape[1]):
            yes = np.bincount(votes[:, labeler], counts * chance, 3) + 1
            no = np.bincount(votes[:, labeler], counts * (1 - chance), 3) + 1
            against, _, in_favour = np.log(yes / yes.sum() / (no / no.sum()))
            odds += np.array([min(against, -np.log(2)), 0, max(in_favour, np.log(2))])[votes[:, labeler]]
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return chance


def _classifier(codes: np.ndarray, counts: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression on single votes and kinds, fitted to the soft labels."""
    rows, weight = _traits(codes), counts / counts.sum()
    out = np.zeros(rows.shape[1])
    for _ in range(25):
        score = 1 / (1 + np.exp(-np.clip(rows @ out, -30, 30)))
        slope = rows.T @ (weight * (score - chance)) + 1e-3 * out
        bend = (rows.T * (weight * score * (1 - score))) @ rows + 1e-3 * np.eye(len(out))
        out -= np.clip(np.linalg.solve(bend, slope), -4, 4)
    return out


def _traits(codes: np.ndarray) -> np.ndarray:
    parts = [codes // 54, codes // 9 % 3, codes // 3 % 3, codes % 3]
    return np.concatenate([np.eye(size)[part] for part, size in zip(parts, (len(KINDS), 3, 3, 3))], axis=1)


def _found(texts: pa.Array, accepted: frozenset[int] | None) -> list[list[tuple]]:
    """Candidates of each text; with a model, only strict and accepted ones."""
    return [[span for span in candidates(text.as_py() or "")
             if accepted is None or span[3] or span[4] in accepted] for text in texts]


def train_span_model(docs: DataFrame) -> SpanModel:
    """Weigh the votes on all candidates in the corpus; one count for each combination is collected."""
    prepare(docs.sparkSession)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [span[4] for spans in _found(batch.column(0), None) for span in spans]
            values, counts = np.unique(np.array(codes, np.int32), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(counts)], names=["code", "n"])

    rows = docs.select("text").mapInArrow(vote, "code int, n long").groupBy("code").agg(F.sum("n").alias("n")).collect()
    codes, counts = np.array([row["code"] for row in rows], int), np.array([row["n"] for row in rows], float)
    if not len(codes):
        return SpanModel(frozenset())
    weights = _classifier(codes, counts, _aggregate(codes, counts))
    loose = codes[(codes // 27 % 2 == 0) & (_traits(codes) @ weights > 0)]
    return SpanModel(frozenset(loose.tolist()))


def personal_data(model: SpanModel, text: Column) -> Column:
    """Array of a text's spans (kind as a place in KINDS, start, end, strict), by kind and start.

    Places count code points and exclude the end.  A null text has none.
    """
    accepted = model.accepted

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        fields = [("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_()), ("votes", pa.int32())]
        names = [name for name, _ in fields]
        return pa.array([[dict(zip(names, span)) for span in spans] for spans in _found(texts, accepted)],
                        pa.list_(pa.struct(fields)))

    return find(text)


def masked(model: SpanModel, text: Column) -> Column:
    """The text with each span replaced by its kind, such as [email]; null stays null."""
    accepted = model.accepted

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(texts.to_pylist(), _found(texts, accepted)):
            done, parts = 0, []
            for start, end, kind in sorted((span[1], span[2], span[0]) for span in spans):
                if start >= done:
                    parts += [text[done:start], f"[{KINDS[kind]}]"]
                done = max(done, end)
            out.append("".join([*parts, text[done:]]) if parts else text)
        return pa.array(out, pa.string())

    return mask(text)
