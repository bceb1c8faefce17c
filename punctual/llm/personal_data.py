"""Personal data in texts, by weak supervision.

Spans that a strict pattern accepts (e-mail and IP addresses, card and phone
numbers) always count.  Looser candidates, such as a phone number without its
country code, a number that might be a card's, or a long mixed string that may
be a password or key, are judged: a pattern, a gazetteer and a context labeler
vote on every candidate of the corpus;
expectation-maximisation estimates from their agreement how reliable each is
and how likely each candidate is personal; and a logistic classifier of spans
is trained on those probabilities.  Votes and traits take few values, so Spark
only counts their combinations and the estimates rest on all documents.

Null and empty texts hold nothing.  Without candidates only strict spans count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.llm.batches import map_batches, prepare_workers

STRICT_KINDS = ("email", "ip", "card", "phone")
KINDS = (*STRICT_KINDS, "secret")
Span = tuple[str, int, int]

# The look-behind only saves trying each later start within a word that has already failed.
LOCAL = "[A-Za-z0-9._%+-]"
EMAIL_HERE = re.compile(LOCAL + r"++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
EMAIL = re.compile(f"(?<!{LOCAL})" + EMAIL_HERE.pattern)
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Candidates: area code and number without country code, long numbers, addresses spelled out, and long strings with letters and digits.
LOOSE_PHONE = re.compile(r"(?<![0-9+] )(?<![0-9+])(?:\([0-9]{2,5}\) ?|0[0-9]{1,4}[ /-])[0-9]{3,4}[ -]?[0-9]{3,5}(?![0-9])")
LOOSE_CARD = re.compile(r"(?<![0-9-])[0-9](?:[ -]?[0-9]){12,18}(?![0-9])")
LOOSE_EMAIL = re.compile(r"[A-Za-z0-9._-]{1,64}(?: ?[\[(]at[\])] ?| at )[A-Za-z0-9-]{1,63}(?: ?[\[(]dot[\])] ?| dot )[A-Za-z]{2,10}\b")
SECRET = re.compile(r"(?<![\w+/.-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}=*(?![\w+/.-])")

# Words that announce each kind, in English, German, French and Spanish.
CONTEXT = {
    "email": ("mail", "contact", "kontakt", "contacto", "write", "correo", "courriel"),
    "card": ("card", "karte", "carte", "tarjeta", "visa", "mastercard", "amex", "payment"),
    "phone": ("phone", "call", "tel", "mobile", "fax", "anruf", "handy", "appel", "llama"),
    "secret": ("token", "secret", "passw", "key", "auth", "bearer", "credential", "kennwort", "contrase", "mot de passe"),
}
# Endings of common mail hosts, first digits of card issuers, how well-known services' keys begin, and area codes kept for fiction or services.
HOST_ENDINGS = ("com", "org", "net", "edu", "gov", "de", "fr", "es", "uk", "eu", "info")
ISSUERS = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
KEY_BEGINNINGS = ("AKIA", "ghp_", "github_pat_", "glpat-", "sk-", "sk_", "xox", "eyJ")
SERVICE_AREAS = ("000", "555", "800", "900", "0800", "0900")


def passes_luhn(digits: str) -> bool:
    """Whether the check digit at the end of a card number is right."""
    total = sum(int(d) for d in digits[::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def digits_of(text: str) -> str:
    """The digits 0 to 9 of a text."""
    return re.sub("[^0-9]", "", text)


def emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses; one may begin right where the last ended."""
    at = 0
    while found := (EMAIL_HERE.match(text, at) if at else None) or EMAIL.search(text, at):
        yield found.span()
        at = found.end()


def strict_spans(text: str) -> list[Span]:
    """What the strict patterns accept, by start and then kind."""
    spans: list[Span] = [("email", *s) for s in emails(text)] if "@" in text else []
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(d := digits_of(m[0])) <= 19 and passes_luhn(d):
            spans.append(("card", *m.span()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 10 <= len(digits_of(m[0])) <= 15:
            spans.append(("phone", *m.span()))
    return in_order(spans)


def in_order(spans: list[Span]) -> list[Span]:
    """Spans by start, then kind."""
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def loose_spans(text: str, strict: list[Span]) -> list[Span]:
    """Candidates that overlap no strict span and no earlier candidate."""
    taken, found = [(a, b) for _, a, b in strict], []
    for kind, pattern in (("secret", SECRET), ("email", LOOSE_EMAIL), ("card", LOOSE_CARD), ("phone", LOOSE_PHONE)):
        for m in pattern.finditer(text) if kind != "email" or "at" in text and "dot" in text else ():
            if all(m.end() <= a or m.start() >= b for a, b in taken):
                taken.append(m.span())
                found.append((kind, *m.span()))
    return in_order(found)


def traits(text: str, span: Span) -> tuple[str, tuple[int, int, int], tuple[int, ...]]:
    """A candidate's kind, the three labelers' votes (1 personal, -1 not, 0 no opinion) and its traits."""
    kind, start, end = span
    value, before = text[start:end], text[max(0, start - 40) : start].lower()
    digits = digits_of(value)
    if kind == "card":
        pattern, known = (1 if passes_luhn(digits) else -1), (1 if digits.startswith(ISSUERS) else -1)
    elif kind == "phone":
        pattern, known = (1 if 9 <= len(digits) <= 12 else -1), (-1 if digits.startswith(SERVICE_AREAS) else 0)
    elif kind == "secret":
        # Names and slugs are made of words and numbers; keys mix letters and digits.
        mixed = max(len(re.findall(r"[0-9][A-Za-z]|[A-Za-z][0-9]", part)) for part in re.split("[-_/+]", value))
        pattern, known = (1 if mixed >= 4 else -1), (1 if value.startswith(KEY_BEGINNINGS) else 0)
    else:
        pattern, known = (1 if "[" in value or "(" in value else -1), (1 if value.lower().endswith(HOST_ENDINGS) else -1)
    context = 1 if any(w in before for w in CONTEXT[kind]) else -1 if re.search(r"[=#/_]\W*$", before) else 0
    grouped = int(bool(re.search(r"[ ()-]", value)))
    alone = int(not re.search(r"\w$", before) and not re.match(r"\w", text[end : end + 1]))
    return kind, (pattern, known, context), (grouped, alone, min(len(digits), 20) // 4)


def estimate(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Each row's probability of being personal and each labeler's reliability, by expectation-maximisation.

    Labelers err independently and are right more often than not; two made-up
    votes, mostly right, keep rare labelers' estimates from extremes.
    """
    reliability, share = np.full(votes.shape[1], 0.75), 0.5
    for _ in range(rounds):
        odds = np.log(share / (1 - share)) + votes @ np.log(reliability / (1 - reliability))
        personal = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        right = np.where(votes > 0, personal[:, None], 1 - personal[:, None]) * (votes != 0) * counts[:, None]
        reliability = np.clip((right.sum(axis=0) + 1.5) / ((counts[:, None] * (votes != 0)).sum(axis=0) + 2), 0.5, 0.99)
        share = (counts @ personal + 1) / (counts.sum() + 2)
    return personal, reliability


def encode(kind: str, votes: tuple[int, ...], own: tuple[int, ...]) -> np.ndarray:
    """The classifier's inputs: kind, each vote for and against, and traits."""
    kinds = [float(kind == k) for k in KINDS]
    return np.array([1.0, *kinds, *[float(v > 0) for v in votes], *[float(v < 0) for v in votes], *own[:2], *[float(own[2] == n) for n in range(6)]])


def train(docs: DataFrame) -> np.ndarray:
    """Weights of the span classifier, learnt from all candidates of ``docs``."""

    def judge(rows: dict[str, list]) -> dict:
        found = [traits(t, s) for t in rows["text"] if t for s in loose_spans(t, strict_spans(t))]
        return {"kind": [f[0] for f in found], "votes": [f[1] for f in found], "own": [f[2] for f in found]}

    judged = map_batches(docs.select("text"), "kind string, votes array<int>, own array<int>", judge)
    # At most 4 kinds, 27 combinations of votes and 24 of traits.
    combinations = sorted(tuple(map(tuple, (r[0:1], r[1], r[2]))) + (r[3],) for r in judged.groupBy("kind", "votes", "own").count().collect())
    weights = np.zeros(len(encode(KINDS[0], (0, 0, 0), (0, 0, 0))))
    if not combinations:
        return weights
    counts = np.array([c[3] for c in combinations], float)
    personal, _ = estimate(np.array([c[1] for c in combinations], float), counts)
    inputs = np.array([encode(c[0][0], c[1], c[2]) for c in combinations])
    share = np.sqrt(counts) / np.sqrt(counts).sum()
    for _ in range(2000):
        guess = 1 / (1 + np.exp(-inputs @ weights))
        weights -= 2.0 * ((guess - personal) * share @ inputs + 1e-4 * weights)
    return weights


def find_spans(text: str | None, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """The strict spans of a text, and all spans: those and the candidates judged personal."""
    text = text or ""
    strict = strict_spans(text)
    added = [s for s in loose_spans(text, strict) if encode(*traits(text, s)) @ weights > 0]
    return strict, in_order(strict + added)


def written(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, comma-joined."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def find_personal_data(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Counts of strict spans of each kind, a digest of them, and all ``spans``, for each document."""

    def find(rows: dict[str, list]) -> dict:
        found = [find_spans(t, weights) for t in rows["text"]]
        counts = {f"n_{k}": [sum(s[0] == k for s in strict) for strict, _ in found] for k in STRICT_KINDS}
        digests = [sha256(written(strict).encode()).hexdigest() for strict, _ in found]
        return {"doc_id": rows["doc_id"], **counts, "base_sha256": digests, "spans": [written(every) for _, every in found]}

    schema = "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"
    return map_batches(docs.select("doc_id", "text"), schema, find)


def mask(text: str | None, weights: np.ndarray) -> str | None:
    """A text with each span replaced by its kind, as ``[EMAIL]``; overlapping spans become one."""
    if not text:
        return text
    parts, at = [], 0
    for kind, start, end in find_spans(text, weights)[1]:
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def mask_personal_data(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with personal data in ``text`` masked."""
    prepare_workers(docs.sparkSession)

    @F.pandas_udf("string")
    def masked(texts):
        return texts.map(lambda t: mask(t, weights))

    return docs.withColumn("text", masked("text"))
