"""Personal data in text, by weak supervision; DataFrame functions only.

Patterns propose spans.  E-mail and network addresses, card numbers and phone numbers
in full form are always reported.  Other long numbers are reported if a classifier
takes them for personal data.  Nobody labels its training data: labelers look at a
span's form, at lists of known beginnings and at the words before it, and vote yes, no
or nothing.  Expectation-maximisation estimates how reliable each labeler is from how
they agree over the whole corpus, and the classifier learns from the result.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOCAL = "A-Za-z0-9._%+-"
# Same matches as the plain forms; possessive, and begun only where a match can begin,
# so that very long runs take no longer than short ones.
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "number": r"(?<![A-Za-z0-9])[0-9](?:[\x20().-]{0,2}+[0-9]){6,}+(?![A-Za-z0-9])",
}
BASE_KINDS = ("email", "ip", "card", "phone")
_CARD_STARTS = r"^(4|5[1-5]|2[2-7]|3[47]|6011|65)"           # issuers of payment cards
_AREA_STARTS = r"^1?[2-9][0-9]{2}[2-9]"                      # area code and exchange, North America
_CUES = r"(?i)\b(phone|tel|call|mobile|fax|card|visa|account|iban|ssn|passport|contact|born|whatsapp)\b[^.\n]{0,16}$"
_OTHER_CUES = r"(?i)(\b(isbn|version|order|invoice|page|total|figure|issue|doi|lot|sku)\b[^.\n]{0,16}|[$€£#]\s?)$"
LABELERS = ("grouped", "known_start", "cue_before", "other_cue", "length")


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit fits: every second digit from the right counts double."""
    last = F.length(digits)
    total = F.aggregate(F.sequence(F.lit(1), last), F.lit(0), lambda s, i: s + F.when(
        (last - i) % 2 == 0, F.substring(digits, i, 1).cast("int")).otherwise(
        F.element_at(F.array(*(F.lit(x) for x in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))),
                     F.substring(digits, i, 1).cast("int") + 1)))
    return total % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    """Whether a match of a kind's pattern is one of that kind."""
    digits = _digits(match)
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: part.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})$"))
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _spans(kind: str) -> Column:
    """Valid matches in column ``text`` with start, end and the text just before.

    ``found_<kind>`` holds all matches; what stands between them gives their places.
    """
    found = F.col(f"found_{kind}")
    gaps = F.split("text", PATTERNS[kind], -1)
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(
        "array<struct<start:long,end:long,match:string,before:string>>").alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["match"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["match"].alias("match"),
                        F.right(pair["gap"], F.lit(32)).alias("before"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(found)), found,
                       lambda g, m: F.struct(g.alias("gap"), m.alias("match")))
    spans = F.filter(F.aggregate(pairs, start, add)["spans"], lambda s: _valid(kind, s["match"]))
    return F.when(F.size(found) > 0, spans).otherwise(start["spans"])


def _votes(span: Column) -> dict[str, Column]:
    """1, 0 or null from each labeler, for a long number."""
    digits, match = _digits(span["match"]), span["match"]
    n = F.length(digits)
    return {
        "grouped": F.when(match.rlike(r"^(1[ .-])?\(?[0-9]{3}\)?[ .-]{1,2}[0-9]{3}[ .-][0-9]{4}$"
                                      r"|^[0-9]{3}-[0-9]{2}-[0-9]{4}$|^([0-9]{4}[ -]){3}[0-9]{1,7}$"), 1)
                    .when(match.rlike(r"^[0-9]+\.[0-9]+$"), 0),
        "known_start": F.when(((n.between(13, 19)) & digits.rlike(_CARD_STARTS))
                              | (n.isin(10, 11) & digits.rlike(_AREA_STARTS)), 1).when(n >= 13, 0),
        "cue_before": F.when(span["before"].rlike(_CUES), 1),
        "other_cue": F.when(span["before"].rlike(_OTHER_CUES), 0),
        "length": F.when(n.isin(9, 10, 11, 16), 1).otherwise(0),
    }


def reliabilities(patterns: list[tuple[tuple[int | None, ...], int]], turns: int = 50) -> tuple[
        float, list[tuple[float, float]], list[float]]:
    """Expectation-maximisation over vote patterns and how often each occurs.

    Returns the share of true spans, for each labeler the chance that it says yes to
    a true and to another span (given that it votes), and each pattern's chance to
    be true.
    """
    share, rates = 0.5, [(0.8, 0.2)] * (len(patterns[0][0]) if patterns else 0)
    truth: list[float] = []
    for _ in range(turns):
        truth = []
        for votes, _ in patterns:
            odds = math.log(share / (1 - share))
            for vote, (yes, wrong) in zip(votes, rates):
                if vote is not None:
                    odds += math.log(yes / wrong) if vote else math.log((1 - yes) / (1 - wrong))
            truth.append(1 / (1 + math.exp(-max(min(odds, 50), -50))))
        total = sum(n for _, n in patterns)
        share = (sum(p * n for p, (_, n) in zip(truth, patterns)) + 1) / (total + 2)
        rates = []
        for i in range(len(LABELERS)):
            own = [(v[i], p, n) for p, (v, n) in zip(truth, patterns) if v[i] is not None]
            true, other = sum(p * n for _, p, n in own), sum((1 - p) * n for _, p, n in own)
            # Labelers are taken to be better than chance, or truth could turn into its opposite.
            yes = (sum(p * n for v, p, n in own if v) + 8) / (true + 10)
            wrong = (sum((1 - p) * n for v, p, n in own if v) + 2) / (other + 10)
            rates.append((max(yes, 0.51), min(wrong, 0.49)))
    return share, rates, truth


def span_classifier(patterns: list[tuple[tuple[int | None, ...], int]], turns: int = 300) -> list[float]:
    """Weights for each labeler's yes and no, and a shift last: a logistic model of the
    estimated truth, each pattern weighing as often as it occurs."""
    _, _, truth = reliabilities(patterns)
    rows = [([float(v == x) for v in votes for x in (1, 0)] + [1.0], n, p)
            for (votes, n), p in zip(patterns, truth)]
    weights, total = [0.0] * (2 * len(LABELERS) + 1), sum(n for _, n in patterns) or 1
    for _ in range(turns):
        slope = [0.001 * w for w in weights]
        for x, n, p in rows:
            miss = (1 / (1 + math.exp(-sum(w * v for w, v in zip(weights, x)))) - p) * n / total
            slope = [s + miss * v for s, v in zip(slope, x)]
        weights = [w - 2.0 * s for w, s in zip(weights, slope)]
    return weights


def _proposed(docs: DataFrame) -> DataFrame:
    """``docs`` with the spans of each kind; long numbers only outside other spans."""
    found = docs.withColumn("text", F.coalesce("text", F.lit(""))).withColumns(
        {f"found_{k}": F.regexp_extract_all("text", F.lit(p), F.lit(0)) for k, p in PATTERNS.items()})
    spans = found.withColumns({k: _spans(k) for k in PATTERNS}).drop(*(f"found_{k}" for k in PATTERNS))
    taken = F.concat(*BASE_KINDS)
    return spans.withColumn("number", F.filter("number", lambda s: ~F.exists(
        taken, lambda t: (t["start"] < s["end"]) & (s["start"] < t["end"]))))


def _accepted(proposed: DataFrame, weights: list[float]) -> DataFrame:
    def likely(span: Column) -> Column:
        score = F.lit(weights[-1])
        for i, vote in enumerate(_votes(span).values()):
            score = score + F.when(vote == 1, weights[2 * i]).when(vote == 0, weights[2 * i + 1]).otherwise(0.0)
        return score > 0
    return proposed.withColumn("number", F.filter("number", likely))


def _learned(proposed: DataFrame) -> list[float]:
    """The classifier for a corpus.  At most 3^5 vote patterns come to the driver."""
    votes = (proposed.select(F.explode("number").alias("span"))
             .select(*(v.alias(k) for k, v in _votes(F.col("span")).items())).groupBy(*LABELERS).count())
    return span_classifier(sorted(((tuple(r[:-1]), r[-1]) for r in votes.collect()), key=str))


def _in_order() -> Column:
    """All spans of a document by start and kind, each with its negative end (``back``)."""
    def ranked(rank: int, kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), (-s["end"]).alias("back"), F.lit(kind).alias("kind")))
    return F.array_sort(F.concat(*(ranked(i, k) for i, k in enumerate(PATTERNS))))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in each document (``doc_id``, ``text``): ``doc_id`` and ``spans``, an
    array of ``start``, ``end`` (code points, end exclusive) and ``kind`` by start and kind,
    empty for a null or clean text.  One row comes out per row that went in; other columns
    are ignored."""
    docs = docs.select("doc_id", "text")
    weights = _learned(_proposed(docs))
    return _accepted(_proposed(docs), weights).select("doc_id", F.transform(
        _in_order(), lambda s: F.struct(s["start"].alias("start"), (-s["back"]).alias("end"),
                                        s["kind"].alias("kind"))).alias("spans"))


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind in square
    brackets; where spans overlap, the first names the whole.  A null text stays
    null, and all other columns stay as they are."""
    weights = _learned(_proposed(docs.select("text")))
    columns = docs.columns
    found = _accepted(_proposed(docs.withColumn("whole", F.col("text"))), weights)
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(state: Column, span: Column) -> Column:
        end = -span["back"]
        part = F.when(span["start"] >= state["at"], F.array(
            F.substring(F.col("text"), (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int")),
            F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))).otherwise(F.array().cast("array<string>"))
        return F.struct(F.greatest(state["at"], end).alias("at"), F.concat(state["parts"], part).alias("parts"))

    done = F.aggregate("spans", start, cut)
    rest = F.substring(F.col("text"), (F.col("done.at") + 1).cast("int"), F.length("text"))
    return (found.withColumn("spans", _in_order())
            .withColumn("done", F.when(F.size("spans") > 0, done))
            .withColumn("text", F.when(F.col("done").isNull(), F.col("whole")).otherwise(
                F.concat(F.array_join("done.parts", ""), rest)))
            .select(*columns))
