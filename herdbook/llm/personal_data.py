"""Finding personal data in texts: patterns propose, checksums confirm, nearby words weigh in.

E-mail and network addresses, payment cards and international phone numbers are
reported whenever their form is right.  Bank accounts and phone numbers without a
country code look like other things, so they are reported only when their score
is high enough: a checksum and words such as "phone" near by raise it, words such
as "invoice" lower it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from string import ascii_letters, digits

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from herdbook.llm.common import read_corpus

#: Kinds in the order they are listed; those of the first row are always reported.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "local_phone")
#: How likely a match is personal data before its surroundings are read.
PRIOR = {"email": 0.9, "ip": 0.5, "card": 0.8, "phone": 0.7, "iban": 0.8, "local_phone": 0.3}
LEAST_SCORE = 0.5
WORD_WEIGHT = 0.25
#: Characters read before and after a match.
NEAR = 40

#: Words that speak for a kind, in English, German, French and Spanish.
SUPPORT = {
    "email": {"email", "mail", "contact", "kontakt", "correo", "courriel"},
    "ip": {"ip", "host", "server", "login", "client"},
    "card": {"card", "visa", "mastercard", "credit", "karte", "carte", "tarjeta"},
    "phone": {"phone", "tel", "telephone", "call", "mobile", "fax", "telefon", "anruf", "téléphone", "appel", "teléfono", "llamar", "móvil"},
    "iban": {"iban", "account", "bank", "transfer", "konto", "compte", "cuenta"},
}
SUPPORT["local_phone"] = SUPPORT["phone"]
AGAINST = {"version", "build", "order", "invoice", "isbn", "example", "rechnung", "facture", "factura", "pedido"}

_LOCAL = ascii_letters + digits + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: The second choice steps over a number that starts no address, so long ones are read once.
_IP = re.compile(r"([0-9]++(?:\.[0-9]++){3})|[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_LOCAL_PHONE = re.compile(r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?)?[0-9](?:[ ./-]?[0-9]){5,12}(?![\w-])")
_WORD = re.compile(r"[^\W\d_]+")

Span = tuple[int, int, int, float]


def luhn(number: str) -> bool:
    """Whether the digits pass the check of payment cards: every second one doubled, from the right."""
    values = [int(d) for d in reversed(number)]
    return (sum(values[::2]) + sum(2 * d - 9 * (d > 4) for d in values[1::2])) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an international bank account number has the right check digits."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if c in digits)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses around each @; the part before it starts where its letters do, or where the last address ended."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    for match in _IBAN.finditer(text):
        found = match.group()
        # Capital words after an account number are not part of it.
        while found and not mod_97(found.replace(" ", "")):
            found = found.rpartition(" ")[0]
        if len(found.replace(" ", "")) >= 15:
            yield match.start(), match.start() + len(found)


def candidates(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, stop) of all matches that pass their checks."""
    for start, stop in _emails(text):
        yield "email", start, stop
    for match in _IP.finditer(text):
        if match[1] and all(len(part) < 4 and int(part or 0) < 256 for part in (x.lstrip("0") for x in match[1].split("."))):
            yield "ip", *match.span()
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 13 and 13 <= len(number := _digits(match.group())) <= 19 and luhn(number):
            yield "card", *match.span()
    for match in _PHONE.finditer(text):
        if 9 <= len(_digits(match.group())) <= 15:
            yield "phone", *match.span()
    for start, stop in _accounts(text):
        yield "iban", start, stop
    for match in _LOCAL_PHONE.finditer(text):
        yield "local_phone", *match.span()


def score(text: str, kind: str, start: int, stop: int) -> float:
    """How surely a match is personal data, between 0 and 1, given the words around it."""
    near = set(_WORD.findall((text[max(0, start - NEAR):start] + " " + text[stop:stop + NEAR]).lower()))
    change = min(2, len(near & SUPPORT[kind])) - len(near & AGAINST)
    return round(min(1.0, max(0.0, PRIOR[kind] + WORD_WEIGHT * change)), 4)


def personal_spans(text: str | None) -> list[Span]:
    """(kind's number, start, stop, score) of the personal data in ``text``, by kind and start."""
    found: list[Span] = []
    for kind, start, stop in candidates(text or ""):
        sure = score(text, kind, start, stop)
        if kind in BASE_KINDS or sure >= LEAST_SCORE and not any(start < t and s < stop for _, s, t, _ in found):
            found.append((KINDS.index(kind), start, stop, sure))
    return sorted(found)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id and ``spans``: an array of (kind, start, stop, score), by kind and start.

    Positions are code points, the end exclusive.  Base kinds may overlap each
    other; the others are listed only where nothing else is.  A null or empty
    text has no spans; repeated rows and null ids stay; other columns are left out.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("score", pa.float64())])
        for batch in batches:
            spans = [[{"kind": KINDS[kind], "start": start, "stop": stop, "score": sure} for kind, start, stop, sure in personal_spans(text.as_py())]
                     for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, pa.list_(span))], ["doc_id", "spans"])

    return docs.select(docs["doc_id"].cast("long"), docs["text"].cast("string")).mapInArrow(
        scan, "doc_id long, spans array<struct<kind:string,start:long,stop:long,score:double>>")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def find_personal_data_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The personal data of every document, counted and listed."""
    found = find_personal_data(read_corpus(spark, sf_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
