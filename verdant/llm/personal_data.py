"""Personal data in texts: rules for plain forms, weak supervision for disguised ones.

Plain e-mail addresses, IP addresses, payment cards and international phone numbers follow
fixed forms and are always reported. Looser patterns propose more spans (national phone numbers,
addresses spelled with "at" and "dot"). Labelers then vote on each proposal or abstain:
regular expressions, gazetteers and the words around it. Expectation maximisation over the counts of vote
patterns estimates how reliable each labeler is, and its posteriors train the classifier that decides on the
proposed spans.

Only counts of vote patterns reach the driver: three outcomes for each of five labelers and four kinds.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.texts import full_text, read_documents, stored

KINDS = ["email", "ip", "card", "phone"]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits, which keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")

_SPELLED_EMAIL = re.compile(r"\b[A-Za-z0-9._+-]{1,64} ?(?:@|\(at\)|\[at\]| at ) ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|\(dot\)|\[dot\]| dot ) ?[A-Za-z0-9-]{2,24}){1,4}\b", re.I)
_SPELLED_CUE = re.compile(r"[(\[ ]dot[)\] ]|[(\[]at[)\]]", re.I)
_NATIONAL_PHONE = re.compile(r"(?<![0-9+(])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])")

#: Gazetteers: frequent top-level domains and area codes that no phone has.
TOP_LEVEL = frozenset("com org net edu gov io de fr es uk it eu info".split())
NO_AREA = frozenset("000 111 555 999".split())
#: Words that announce personal data, and words that announce other numbers.
CUES = re.compile(r"\b(?:mail|e-mail|email|contact|write|reach|call|phone|tel|telephone|mobile|fax|kontakt|telefon|appelez|correo|llame)\b", re.I)
OTHER = re.compile(r"\b(?:isbn|issn|order|invoice|version|serial|part|ticket|page|id|no|nr)\b[ .:#]*$", re.I)
CONTEXT = 40


def luhn(digits: str) -> bool:
    values = np.frombuffer(digits.encode(), np.uint8)[::-1] - 48
    doubled = values[1::2].astype(int) * 2
    return int(values[::2].sum() + (doubled - 9 * (doubled > 9)).sum()) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        else:
            free = max(free, at + 1)
        at = text.find("@", free)


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every plain form, by start and then kind; leftmost and without overlaps per kind."""
    found = [(s, 0, e) for s, e in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _NOT_DIGITS.sub("", m[0])) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= len(_NOT_DIGITS.sub("", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return [(start, end, KINDS[kind]) for start, kind, end in sorted(found)]


def proposed_spans(text: str, plain: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Looser forms that touch no plain span."""
    found = [(m.start(), m.end(), "email") for m in _SPELLED_EMAIL.finditer(text)] if _SPELLED_CUE.search(text) else []
    found += [(m.start(), m.end(), "phone") for m in _NATIONAL_PHONE.finditer(text)]
    out, free = [], 0
    for start, end, kind in sorted(found):
        if start >= free and not any(start < e and s < end for s, e, _ in plain):
            out.append((start, end, kind))
            free = end
    return out


def votes(text: str, start: int, end: int, kind: str, plain: bool) -> str:
    """One sign per labeler: + for personal data, - against, 0 for no opinion."""
    span, before, after = text[start:end], text[max(0, start - CONTEXT):start], text[end:end + CONTEXT]
    digits = _NOT_DIGITS.sub("", span)
    form = "+" if plain or kind == "email" and re.search(r"\((?:at|dot)\)|\[(?:at|dot)\]", span, re.I) or span.startswith("(") else "0"
    if kind == "email":
        gazetteer = "+" if re.split(r"[^a-z]+", span.lower().rstrip(")] "))[-1] in TOP_LEVEL else "-"
    elif kind == "phone":
        gazetteer = "-" if digits[-10:-7] in NO_AREA else "0"
    else:
        gazetteer = "0"
    cue = "+" if CUES.search(before) or CUES.search(after) else "0"
    other = "-" if OTHER.search(before) else "0"
    varied = "-" if kind != "email" and len(set(digits)) < 3 else "+" if kind != "email" else "0"
    return form + gazetteer + cue + other + varied


def estimate_reliability(patterns: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """Probability that a span with each vote pattern is personal data, by expectation maximisation.

    Every labeler has its own chances of each vote on true and on false spans. One
    imaginary vote of each kind, leaning the way the vote means, keeps rare votes defined and fixes which class is which.
    """
    names = sorted(patterns)
    n = np.array([patterns[p] for p in names], float)
    signs = np.array([["-0+".index(c) for c in p] for p in names]).reshape(len(names), -1)
    belief = np.clip(0.5 + 0.2 * (signs - 1).sum(axis=1), 0.05, 0.95)
    lean = np.array([[2.0, 1.0, 0.5], [0.5, 1.0, 2.0]])
    for _ in range(rounds):
        log_odds = np.full(len(names), np.log((n @ belief + 1) / (n @ (1 - belief) + 1)))
        for labeler in range(signs.shape[1]):
            chance = lean.copy()
            np.add.at(chance[1], signs[:, labeler], n * belief)
            np.add.at(chance[0], signs[:, labeler], n * (1 - belief))
            chance /= chance.sum(axis=1, keepdims=True)
            log_odds += np.log(chance[1] / chance[0])[signs[:, labeler]]
        belief = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return dict(zip(names, belief.tolist()))


def train_classifier(patterns: dict[tuple[str, str], int], belief: dict[str, float], steps: int = 500) -> dict[tuple[str, str], float]:
    """A logistic classifier of (kind, votes), trained on the estimated beliefs; returns its verdict on each pair seen."""
    seen = sorted(patterns)
    if not seen:
        return {}
    x = np.array([[1.0] + [kind == k for k in KINDS] + [c == sign for c in signs for sign in "-+"] for kind, signs in seen], float)
    share = np.array([patterns[s] for s in seen], float)
    share /= share.sum()
    target, weights = np.array([belief[signs] for _, signs in seen]), np.zeros(x.shape[1])
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-x @ weights))
        weights += 0.5 * (x.T @ (share * (target - guess)) - 1e-4 * weights)
    return dict(zip(seen, (1 / (1 + np.exp(-x @ weights))).tolist()))


_SCAN = ("doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
         "spans array<struct<start: long, end: long, kind: string, plain: boolean, votes: string>>")


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        out = []
        for doc_id, text in zip(rows["doc_id"], rows["text"]):
            plain = plain_spans(text)
            spans = [(*s, True) for s in plain] + [(*s, False) for s in proposed_spans(text, plain)]
            listed = ",".join(f"{kind}:{start}:{end}" for start, end, kind in plain)
            out.append((doc_id, *(sum(k == kind for *_, k in plain) for kind in KINDS), hashlib.sha256(listed.encode()).hexdigest(),
                        [{"start": s, "end": e, "kind": k, "plain": p, "votes": votes(text, s, e, k, p)} for s, e, k, p in spans]))
        frame = pd.DataFrame(out, columns=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])
        yield frame.astype({"doc_id": "Int64"})


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every whole text.

    Returns per row: doc_id, n_email, n_ip, n_card, n_phone (plain forms), base_sha256 of their list, and
    spans: an array of start, end (code points, end exclusive), kind and plain, in order of start and kind. It holds every plain span
    and the proposed ones that the classifier accepts. Null and empty texts have none; repeated rows are repeated.
    """
    scanned = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), full_text().alias("text")).mapInPandas(_scan, _SCAN), "spans")
    counts = scanned.select(F.explode("spans").alias("s")).groupBy("s.kind", "s.votes").count().collect()
    patterns = {(r["kind"], r["votes"]): r["count"] for r in counts}
    by_votes: dict[str, int] = {}
    for (_, signs), n in patterns.items():
        by_votes[signs] = by_votes.get(signs, 0) + n
    verdict = train_classifier(patterns, estimate_reliability(by_votes)) if patterns else {}
    accepted = [f"{kind}{signs}" for (kind, signs), p in verdict.items() if p >= 0.5]
    kept = F.filter("spans", lambda s: s["plain"] | F.concat(s["kind"], s["votes"]).isin(accepted))
    order = F.array(*map(F.lit, KINDS))
    ordered = F.transform(F.array_sort(F.transform(kept, lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("place"), s["end"].alias("end"), s["kind"].alias("kind"), s["plain"].alias("plain")))),
                          lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["plain"].alias("plain")))
    return scanned.withColumn("spans", ordered)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document, its spans listed as kind:start:end."""
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return find_personal_data(read_documents(spark, folder)).withColumn("spans", listed)
