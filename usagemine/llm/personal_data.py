"""Personal data in texts: labelers vote on spans, and their estimated reliability trains a classifier.

Everything runs as Spark SQL expressions; only counts of vote patterns, whose number
does not depend on the data, reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagemine.config import staged

#: Patterns whose checked matches always count, in output order.  A run of characters is
#: tried from its start only (or from where the last match ended), which keeps matching
#: linear and finds the same spans.
BASE = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Patterns whose matches count if the classifier accepts them.
ADDED = {
    "local_phone": r"(?<![0-9+])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[.-][0-9]{4}(?![0-9])",
    "national_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "secret": r"""(?<=(?i:password|passwd|secret|token|api_key|apikey)\x20{0,2}[=:]\x20{0,2}["']?)[A-Za-z0-9+/_-]{12,}+""",
}
#: What a text must hold to be searched for a kind at all.
NEEDS = {"email": "@", "phone": r"\+[0-9]", "secret": r"(?i)(?:password|passwd|secret|token|api_?key)\x20{0,2}[=:]"}
KINDS = [*BASE, *ADDED]
#: Known top-level domains, card issuers' first digits, calling codes and placeholders.
GAZETTEER = {
    "email": r"(?i)\.(?:com|org|net|edu|gov|io|info|eu|de|fr|es|it|nl|uk|us|ca|ch|at|be)$",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
    "local_phone": r"^\(?[2-9][0-9]{2}\)?.[2-9]",
    "national_id": r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)",
    "secret": r"^(?!(?i:example|changeme|placeholder|x{6}|your))",
}
#: What a careful writer's value looks like.
STRICT = {
    "email": r"^[A-Za-z0-9](?!.*\.\.)[^@]*[A-Za-z0-9]?@", "ip": r"^(?:0|[1-9][0-9]*)(?:\.(?:0|[1-9][0-9]*)){3}$",
    "card": r"^(?:[0-9]+|[0-9]{4}([\x20-])[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{1,4})?)$", "phone": r"[0-9]{3,4}$",
    "local_phone": r"^(?:\([0-9]{3}\)\x20|[0-9]{3}([.-])[0-9]{3}\1)", "national_id": r"-",
    "secret": r"^(?=.*[0-9])(?=.*[A-Za-z])",
}
#: Words just before a span that speak for it.
CONTEXT = {
    "email": "mail|contact|write|address", "ip": "ip|host|server|address|login", "card": "card|visa|credit|payment|account",
    "phone": "phone|tel|call|mobile|fax|contact", "local_phone": "phone|tel|call|mobile|fax|contact",
    "national_id": "ssn|social|security|identity", "secret": "password|passwd|secret|token|key",
}
AGAINST = r"(?i)\b(?:version|isbn|order|invoice|page|release|part|item)\b[^A-Za-z]*$"
#: Matches whose places are counted together.
BLOCK = 64
LABELERS = ["pattern", "gazetteer", "context"]


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])){3}$")
    if kind == "card":
        return F.char_length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.char_length(digits).between(9, 15)
    return F.lit(True)


def _spans(kind: str, pairs: Column) -> Column:
    """Checked matches with their code-point positions and the 30 characters before them.

    ``pairs`` are all matches with what lies before each.  They are read in blocks, whose
    places come first: a growing array is copied at every step, so none may be long.
    """
    length = lambda pair: F.char_length(pair["gap"]) + F.char_length(pair["value"])
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(pairs) - 1) / BLOCK).cast("int")),
                         lambda i: F.slice(pairs, i * BLOCK + 1, F.lit(BLOCK)))
    places = F.aggregate(blocks, F.array(F.lit(0)), lambda seen, block: F.array_append(
        seen, F.element_at(seen, -1) + F.aggregate(block, F.lit(0), lambda n, pair: n + length(pair))))

    def add(seen: Column, pair: Column) -> Column:
        begin, stop = seen["at"] + F.char_length(pair["gap"]), seen["at"] + length(pair)
        span = F.struct(begin.alias("start"), stop.alias("stop"), pair["value"].alias("value"), F.right(pair["gap"], F.lit(30)).alias("before"))
        return F.struct(stop.alias("at"), F.when(_valid(kind, pair["value"]), F.array_append(seen["spans"], span))
                        .otherwise(seen["spans"]).alias("spans"))

    none = F.expr("cast(array() as array<struct<start:int,stop:int,value:string,before:string>>)").alias("spans")
    return F.flatten(F.zip_with(blocks, F.slice(places, 1, F.size(places) - 1), lambda block, at: F.aggregate(
        block, F.struct(at.alias("at"), none), add, lambda seen: seen["spans"])))


def _votes(kind: str, span: Column) -> Column:
    """One digit per labeler: 0 against, 1 no opinion, 2 for."""
    known = F.when(span["value"].rlike(GAZETTEER[kind]), "2").otherwise("0") if kind in GAZETTEER else F.lit("1")
    return F.concat(F.when(span["value"].rlike(STRICT[kind]), "2").otherwise("0"), known,
                    F.when(span["before"].rlike(rf"(?i)\b(?:{CONTEXT[kind]})"), "2")
                    .when(span["before"].rlike(AGAINST), "0").otherwise("1"))


def candidate_spans(docs: DataFrame, carry: Sequence[str]) -> DataFrame:
    """``row``, a struct of the columns to carry, and ``spans``: every checked match of every kind, with its place and its votes."""
    texts = docs.select(F.struct(*carry).alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    patterns = BASE | ADDED
    matches = {kind: F.regexp_extract_all("text", F.lit(p), F.lit(0)) for kind, p in patterns.items()}
    found = texts.select("row", "text", *[
        (F.when(F.col("text").rlike(NEEDS[kind]), m) if kind in NEEDS else m).alias(kind) for kind, m in matches.items()])
    paired = found.select("row", *[F.when(F.size(kind) > 0, F.arrays_zip(
        F.col(kind).alias("value"), F.slice(F.split("text", patterns[kind], -1), 1, F.size(kind)).alias("gap"))).alias(kind) for kind in patterns])
    placed = paired.select("row", *[F.when(F.size(kind) > 0, _spans(kind, F.col(kind))).alias(kind) for kind in patterns])

    def judged(kind: str) -> Column:
        made = F.transform(kind, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["stop"].alias("stop"),
                                                    _votes(kind, s).alias("votes")))
        return F.coalesce(made, F.expr("cast(array() as array<struct<kind:string,start:int,stop:int,votes:string>>)"))

    return placed.select("row", F.concat(*map(judged, patterns)).alias("spans"))


def estimate_reliability(patterns: Sequence[tuple[str, str, int]], steps: int = 50) -> list[float]:
    """Probability that the spans of each (kind, votes, count) pattern are real, by expectation maximisation.

    Labelers are taken to err independently, each with its own probabilities of every
    vote for real and for false spans; kinds differ in how many of their spans are real.
    """
    belief = [(1 + v.count("2")) / (2 + v.count("2") + v.count("0")) for _, v, _ in patterns]
    for _ in range(steps):
        share, said = {}, {}
        for (kind, votes, count), p in zip(patterns, belief):
            for real, weight in ((1, p * count), (0, (1 - p) * count)):
                share[kind, real] = share.get((kind, real), 1.0) + weight
                for labeler, vote in enumerate(votes):
                    said[labeler, vote, real] = said.get((labeler, vote, real), 1.0 + (vote == "02"[real])) + weight
        total = {(i, real): sum(w for (j, _, r), w in said.items() if (j, r) == (i, real)) for i in range(len(LABELERS)) for real in (0, 1)}
        for at, (kind, votes, _) in enumerate(patterns):
            odds = math.log(share[kind, 1] / share[kind, 0]) + sum(
                math.log(said[i, v, 1] / total[i, 1]) - math.log(said[i, v, 0] / total[i, 0]) for i, v in enumerate(votes))
            belief[at] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return belief


def features(kind: str, votes: str) -> list[str]:
    return ["bias", f"kind {kind}", *(f"{name} {vote}" for name, vote in zip(LABELERS, votes))]


def train_classifier(patterns: Sequence[tuple[str, str, int]], belief: Sequence[float], steps: int = 300) -> dict[str, float]:
    """Logistic regression from a span's kind and votes to the estimated probabilities."""
    weights = {name: 0.0 for kind, votes, _ in patterns for name in features(kind, votes)}
    total = sum(count for _, _, count in patterns)
    for _ in range(steps):
        slope = dict.fromkeys(weights, 0.0)
        for (kind, votes, count), p in zip(patterns, belief):
            named = features(kind, votes)
            error = p - 1 / (1 + math.exp(-sum(weights[n] for n in named)))
            for n in named:
                slope[n] += error * count / total
        for n in weights:
            weights[n] += 2.0 * slope[n] - 0.001 * weights[n]
    return weights


def _found_spans(docs: DataFrame, carry: Sequence[str]) -> DataFrame:
    """``row`` and the ``spans`` that count."""
    found = staged(candidate_spans(docs, carry), "candidate_spans")
    patterns = [tuple(r) for r in found.select(F.explode("spans").alias("s"))
                .groupBy("s.kind", "s.votes").count().orderBy("kind", "votes").collect()]
    weights = train_classifier(patterns, estimate_reliability(patterns)) if patterns else {}
    accepted = [f"{kind} {votes}" for kind, votes, _ in patterns
                if kind in BASE or sum(weights[n] for n in features(kind, votes)) >= 0]
    by_kind = found.withColumns({kind: F.filter("spans", lambda s: s["kind"] == kind) for kind in BASE})
    added = F.filter("spans", lambda s: ~s["kind"].isin(*BASE) & F.concat_ws(" ", s["kind"], s["votes"]).isin(accepted)
                     & ~reduce(or_, [_meets(F.col(kind), s) for kind in BASE]))
    return by_kind.select("row", F.transform(F.concat(*BASE, added), lambda s: s.dropFields("votes")).alias("spans"))


def _meets(spans: Column, other: Column) -> Column:
    """Whether ``other`` overlaps one of ``spans``, which do not overlap each other and come by start; by binary search."""
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(31))])
    earlier = F.aggregate(steps, F.lit(0), lambda n, step: F.when(
        (step <= F.size(spans) - n) & (F.get(spans, n + step - 1)["start"] < other["stop"]), n + step).otherwise(n))
    return F.coalesce(F.get(spans, earlier - 1)["stop"] > other["start"], F.lit(False))


def personal_data_spans(docs: DataFrame) -> DataFrame:
    """Find personal data in every whole text.

    Checked matches of the :data:`BASE` patterns always count.  Matches of the
    :data:`ADDED` patterns count if they overlap no base span and the classifier, trained
    on the labelers' votes over all spans, accepts them.

    Returns ``doc_id`` and ``spans``, an array of ``kind, start, stop`` (code points, end
    exclusive) by kind and start, one row per input row.  A null text counts as empty and
    has no spans.  Repeated rows are searched each.  An empty table gives an empty result.
    """
    return _found_spans(docs, ["doc_id"]).select("row.doc_id", "spans")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with the spans that :func:`personal_data_spans` finds masked in ``text``; null texts stay null."""
    found = _found_spans(docs, docs.columns)
    return found.select(*[mask_spans(F.col("row.text"), F.col("spans")).alias("text") if c == "text" else F.col(f"row.`{c}`")
                          for c in docs.columns])


def mask_spans(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets; overlapping spans are joined under the first."""
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("parts"))

    def add(seen: Column, span: Column) -> Column:
        part = F.concat(F.substring(text, seen["at"] + 1, span["start"] - seen["at"]), F.lit("<"), span["kind"], F.lit(">"))
        return F.struct(F.greatest(seen["at"], span["stop"]).alias("at"),
                        F.when(span["start"] >= seen["at"], F.concat(seen["parts"], F.array(part)))
                        .otherwise(seen["parts"]).alias("parts"))

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"))))
    return F.aggregate(ordered, start, add, lambda seen: F.concat(
        F.array_join(seen["parts"], ""), F.substring(text, seen["at"] + 1, F.char_length(text))))
