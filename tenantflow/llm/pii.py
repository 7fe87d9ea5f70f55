"""Personal data in texts by weak supervision.

Patterns find the spans that are certain. Looser forms are only candidates:
three labelers vote on each, by form, by known values and by the words before
it. Expectation-maximisation over the votes of all candidates estimates how far
each labeler can be trusted, and a classifier trained on its answers decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantflow.llm.tables import settled, table

KINDS = ("email", "ip", "card", "phone")
ROWS = 2000

LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match that begins inside a run of digits would have begun with the run.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Looser forms: mail addresses spelled out, shorter cards, IPv6, phone numbers without a country.
LOOSE = {
    "email": re.compile(r"(?i)\b[a-z0-9._%+-]{1,64}\s?(?:\(at\)|\[at\]|\sat\s)\s?[a-z0-9-]{1,63}"
                        r"(?:\s?(?:\(dot\)|\[dot\]|\sdot\s)\s?[a-z0-9-]{1,63})+"),
    "ip": re.compile(r"(?i)(?<![0-9a-f:])(?:[0-9a-f]{1,4}:){7}[0-9a-f]{1,4}(?![0-9a-f:])"),
    "card": re.compile(r"(?<![0-9])[0-9]{4}([\x20-]?)[0-9]{6}\1[0-9]{5}(?![0-9])"),
    "phone": re.compile(r"(?<![0-9+])(?:\([0-9]{3}\)\x20?|[0-9]{3}[.\x20-])[0-9]{3}[.\x20-][0-9]{4}(?![0-9])"),
}
#: What a text must hold for a search of the loose form to be worth its time.
NEEDED = {"email": re.compile(r"(?i)[\s(\[]dot[\s)\]]"), "ip": re.compile(r":[0-9a-fA-F]{1,4}:[0-9a-fA-F]{1,4}:"),
          "card": re.compile("[0-9]{5}"), "phone": re.compile("[0-9]{4}")}
#: Endings of mail hosts, first digits of cards and of public networks, as known values.
TOP_DOMAINS = frozenset("com org net edu gov info io de fr es it uk eu us ca au jp cn in br nl ch".split())
CARD_ISSUERS = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
#: Words before a span that speak for its kind, and words that speak against any.
CUES = {"email": r"mail|contact|write|reach", "ip": r"\bip\b|address|host|server",
        "card": r"card|visa|amex|credit|payment", "phone": r"phone|call|tel\b|tel[.:]|mobile|fax|cell"}
AGAINST = re.compile(r"(?i)version|isbn|order|invoice|serial|ticket|build|\bref\b|\bid\b|part no|=|#")
CUE = {k: re.compile("(?i)" + v) for k, v in CUES.items()}


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        host, start = DOMAIN.match(text, at + 1), at
        while host and start > free and text[start - 1] in LOCAL:
            start -= 1
        if host and start < at:
            yield start, host.end()
            free = host.end()
        at = text.find("@", max(free, at + 1))


def certain_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind number, start and end of the spans that need no vote, ordered."""
    found = [(0, *span) for span in emails(text)] if "@" in text else []
    if not re.search("[0-9]", text):
        return found
    found += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = re.sub("[^0-9]", "", m[0])
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append((2, *m.span()))
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def votes(kind: str, text: str, start: int, end: int, certain: bool) -> str:
    """What the labelers say: ``+``, ``-`` or ``0`` each for form, known values and context."""
    span, before = text[start:end], text[max(0, start - 30):start]
    digits = re.sub("[^0-9]", "", span)
    form = certain or kind == "ip" or kind == "card" and luhn(digits) or kind == "phone" and "(" in span
    if kind == "email":
        known = re.split(r"[^A-Za-z0-9]+", span)[-1].lower() in TOP_DOMAINS
    elif kind == "card":
        known = digits.startswith(CARD_ISSUERS)
    elif kind == "ip":
        known = ":" in span or 0 < int(span.split(".")[0]) < 224
    else:
        known = digits[-10:][:1] not in ("", "0", "1")
    context = "-" if AGAINST.search(before) else "+" if CUE[kind].search(before) else "0"
    return ("+" if form else "-") + ("+" if known else "-") + context


def find_spans(docs: DataFrame) -> DataFrame:
    """One row for each text: ``doc_id`` and ``spans`` with kind number, start, end, certainty and votes.

    Positions count code points and the end is exclusive. Loose candidates
    that overlap a certain span are left out.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part, found = batch.slice(at, ROWS), []
                for value in part.column(1):
                    text = value.as_py() or ""
                    sure = certain_spans(text)
                    spans = [(*s, True) for s in sure]
                    for k, kind in enumerate(KINDS):
                        for m in LOOSE[kind].finditer(text) if NEEDED[kind].search(text) else ():
                            if not any(s < m.end() and m.start() < e for _, s, e in sure):
                                spans.append((k, *m.span(), False))
                    found.append([{"kind": k, "start": s, "end": e, "certain": c, "votes": votes(KINDS[k], text, s, e, c)}
                                  for k, s, e, c in sorted(spans)])
                spans = pa.array(found, pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()),
                                                            ("certain", pa.bool_()), ("votes", pa.string())])))
                yield pa.record_batch({"doc_id": part.column(0), "spans": spans})

    of_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {of_id}, spans array<struct<kind:int,start:int,end:int,certain:boolean,votes:string>>")


def label_model(patterns: list[tuple[str, int]], rounds: int = 50) -> np.ndarray:
    """Probability that spans with each vote pattern are personal data, by expectation-maximisation.

    A labeler is right with some probability of its own, independently of the
    others, and may abstain. It starts out as right in 4 of 5 cases, which also
    weighs as much as ten spans in every round. Either answer is as likely
    beforehand: certain spans outnumber the others and say nothing about them.
    """
    cast = np.array([[{"+": 1, "-": -1, "0": 0}[v] for v in p] for p, _ in patterns])
    n = np.array([c for _, c in patterns], float)
    right = np.full(cast.shape[1], 0.8)
    for _ in range(rounds):
        true = 1 / (1 + np.exp(-cast @ np.log(right / (1 - right))))
        agree = ((cast > 0) * true[:, None] + (cast < 0) * (1 - true[:, None])) * n[:, None]
        right = np.clip((agree.sum(axis=0) + 8) / (((cast != 0) * n[:, None]).sum(axis=0) + 10), 0.55, 0.99)
    return true


def train_span_classifier(patterns: list[tuple[int, str, int]], steps: int = 400) -> set[tuple[int, str]]:
    """Kinds and votes of the spans to accept.

    ``patterns`` has kind number, votes and count. A logistic regression on
    the votes and the kind learns the label model's probabilities.
    """
    if not patterns:
        return set()
    truth = label_model([(v, n) for _, v, n in patterns])
    x = np.array([[1.0] + [float(k == i) for i in range(len(KINDS))] + [float(c == s) for c in v for s in "+-"]
                  for k, v, _ in patterns])
    n = np.array([c for *_, c in patterns], float)
    n = np.sqrt(n) / np.sqrt(n).sum()
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        w -= 2.0 * (x.T @ ((1 / (1 + np.exp(-x @ w)) - truth) * n) + 1e-4 * w)
    return {(k, v) for (k, v, _), z in zip(patterns, x @ w) if z > 0}


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All personal data of every text: ``doc_id, spans``, spans as ``find_spans`` gives them.

    Certain spans always stay; of the others those stay that the classifier
    accepts. Only the number of spans for each kind and combination of votes
    reaches the driver. Null and empty texts have no spans; repeated rows are
    searched each on its own.
    """
    found = settled(find_spans(docs))
    counts = found.select(F.explode("spans").alias("s")).groupBy("s.kind", "s.votes").count().collect()
    accepted = train_span_classifier(sorted((r["kind"], r["votes"], r["count"]) for r in counts))
    good = [f"{k}{v}" for k, v in sorted(accepted)]
    return found.withColumn("spans", F.filter("spans", lambda s: s["certain"] | F.concat(s["kind"].cast("string"), s["votes"]).isin(good)))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind and the spans themselves."""
    found = find_personal_data(table(spark, folder, "documents"))
    certain = F.filter("spans", lambda s: s["certain"])
    kinds = F.array(*[F.lit(k) for k in KINDS])
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")
    number = lambda kind: F.size(F.filter(certain, lambda s: s["kind"] == kind)).cast("bigint")
    counts = [number(i).alias(f"n_{k}") for i, k in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(written(certain).cast("binary"), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
