"""Finds personal data by weak supervision: several labelers vote on each candidate span.

Spans that fit one of four strict formats are always reported.  They, their near
misses and spans of looser formats are candidates.  For each, labelers that know
formats, gazetteers, neighbouring characters and context words vote for, against
or not at all.  Expectation-maximisation estimates from the votes alone how
reliable each labeler is, and so how probable each span.  A logistic model of the
span's own text and surroundings is trained on these probabilities; it decides on
the candidates.  Only counts of distinct vote and trait patterns leave the
executors: both have few places with few values each.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.llm.expressions import let
from fundscope.llm.tables import free_name

KINDS = ["email", "ip", "card", "phone"]
_NAME = r"A-Za-z0-9._%+-"
# Each starts where its run of characters starts, so that long runs are read once.
FORMATS = {
    "email": rf"(?:\G|(?<![{_NAME}]))[{_NAME}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE_FORMATS = {
    "email": rf"(?<![{_NAME}@])[{_NAME}]{{1,64}}+ ?[\[(](?:at|AT)[\])] ?[A-Za-z0-9-]{{1,63}}+(?: ?[\[(](?:dot|DOT)[\])] ?|\.)[A-Za-z]{{2,24}}",
    "ip": r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])",
    "card": r"(?<![0-9-])[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{1,7}(?![0-9-])",
    "phone": r"(?<![0-9.+(-])(?<!\+[0-9]{1,3} )(?:\([0-9]{2,5}\) ?|0[0-9]{1,4}[ /-]|[0-9]{3}[ .-])[0-9]{3,4}[ .-][0-9]{3,5}(?![0-9.-])",
}
# Cheap tests that a text can hold a span of the kind at all.
HINTS = {"email": "@", "phone": "+"}
# Words that announce a span of a kind, in English, German, French and Spanish.
CONTEXT = {
    "email": "e-?mail|mail|contact|kontakt|correo|courriel|write to|address",
    "ip": "ip|server|host|address|adresse|login|client",
    "card": "card|visa|mastercard|amex|karte|carte|tarjeta|payment|credit",
    "phone": "phone|tel|telephone|telefon|téléphone|teléfono|call|fax|mobile|handy|cell|whatsapp",
}
# Words before a number that speak against personal data.
COUNTER_CONTEXT = "isbn|issn|doi|order|invoice|version|page|chapter|section|item|serial|model|part"
# Endings of common mail domains, first groups of routed or local addresses, first digits of card issuers, and country or area codes.
GAZETTEER = {
    "email": r"(?i)(?:com|org|net|edu|gov|io|de|fr|es|uk|eu|info)$",
    "ip": r"(?i)^(?:(?:2[0-9a-f]{3}|fe80|fd[0-9a-f]{2}):|(?:[1-9][0-9]?|1[0-9]{2}|2[01][0-9]|22[0-3])\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6(?:011|5))",
    "phone": r"^(?:\+[1-9]|\(?(?:0[1-9]|[2-9][0-9]{2}))",
}
# How often each labeler that votes is taken to be right about personal and about other spans, before any votes are seen.
LABELERS = {"form": (0.95, 0.9), "gazetteer": (0.85, 0.7), "neighbours": (0.95, 0.4), "context": (0.9, 0.8)}
# The number of votes that these first guesses weigh.
GUESS_VOTES = 20
CONTEXT_CHARACTERS = 24


def match_spans(text: Column, pattern: str) -> Column:
    """All matches of a pattern as structs ``start, end, found``, in characters, the end exclusive."""
    def place(matches: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,found:string>>").alias("spans"))
        def add(state: Column, pair: Column) -> Column:
            begin = state["at"] + F.length(pair["gap"])
            end = begin + F.length(pair["found"])
            return F.struct(end.alias("at"), F.array_append(state["spans"], F.struct(
                begin.alias("start"), end.alias("end"), pair["found"].alias("found"))).alias("spans"))
        pairs = F.zip_with(F.slice(gaps, 1, F.size(matches)), matches, lambda g, m: F.struct(g.alias("gap"), m.alias("found")))
        return F.when(F.size(matches) > 0, F.aggregate(pairs, start, add)["spans"])
    none = F.array().cast("array<struct<start:int,end:int,found:string>>")
    return F.coalesce(let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place), none)


def digits_of(found: Column) -> Column:
    """The digits of a span."""
    return F.regexp_replace(found, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the last digit is the checksum of the others."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        double = digit * 2
        return total + F.when(i % 2 == 0, digit).when(double > 9, double - 9).otherwise(double)
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        return found.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$")
    if kind == "card":
        return let(digits_of(found), lambda d: F.when(F.length(d).between(14, 19), passes_luhn(d)).otherwise(False))
    return F.length(digits_of(found)).between(10, 15) if kind == "phone" else F.lit(True)


def strict_spans(text: Column) -> Column:
    """The spans of the strict formats: structs ``kind`` (its place in ``KINDS``), ``start``, ``end``."""
    none = F.array().cast("array<struct<kind:int,start:int,end:int>>")
    def of(k: int, kind: str) -> Column:
        able = F.contains(text, F.lit(HINTS[kind])) if kind in HINTS else text.rlike("[0-9]" if kind == "card" else r"[0-9]\.[0-9]")
        spans = F.filter(match_spans(text, FORMATS[kind]), lambda s: _valid(kind, s["found"]))
        return F.when(able, F.transform(spans, lambda s: F.struct(
            F.lit(k).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))).otherwise(none)
    return F.concat(*[of(k, kind) for k, kind in enumerate(KINDS)])


def _loose_form(kind: str, found: Column) -> Column:
    """The vote of a looser format: null where it has no rule for its digits."""
    if kind == "phone":
        return F.length(digits_of(found)).between(9, 12)
    return _valid(kind, found) if kind == "card" else F.lit(None).cast("boolean")


def candidate_spans(text: Column) -> Column:
    """All candidates, strict ones included: structs ``kind, start, end, votes, traits``.

    ``votes`` is the kind and one sign per labeler: ``+`` for, ``-`` against, ``0``
    for no vote.  ``traits`` is the kind, whether the span fits a strict format
    (``s``), a loose one (``l``) or fails its rule (``n``), its number of digits in
    steps of four, its separators, its first character, the classes of
    the characters before and after it, and what the words before it speak for.
    """
    none = F.array().cast("array<struct<kind:int,start:int,end:int,votes:string,traits:string>>")
    sign = lambda yes, no: F.when(yes, "+").when(no, "-").otherwise("0")
    side = lambda c: F.when(c.rlike(r"^[\p{L}0-9_]"), "w").when(c.rlike(r"^[^\s]"), "p").otherwise("b")
    def of(k: int, kind: str) -> Column:
        def judged(s: Column, form: Column, fits: str) -> Column:
            found = s["found"]
            around = F.struct(
                F.lower(F.substr(text, F.greatest(s["start"] - CONTEXT_CHARACTERS + 1, F.lit(1)), F.least(s["start"], F.lit(CONTEXT_CHARACTERS)))).alias("before"),
                side(F.substr(text, s["end"] + 1, F.lit(1))).alias("right"), form.alias("form"))
            def described_by(a: Column) -> Column:
                left = side(F.right(a["before"], F.lit(1)))
                words = sign(a["before"].rlike(rf"(?:^|\W)(?:{CONTEXT[kind]})\W*$"), a["before"].rlike(rf"(?:^|\W)(?:{COUNTER_CONTEXT})\W*$"))
                glued = (left == "w") | (a["right"] == "w")
                known = found.rlike(GAZETTEER[kind])
                return F.struct(
                    F.lit(k).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                    F.concat(F.lit(str(k)), sign(a["form"], ~a["form"]), sign(known, ~known), sign(~glued, glued), words).alias("votes"),
                    F.concat(F.lit(str(k)), F.when(~a["form"], "n").otherwise(fits),
                             F.least(F.floor(F.length(digits_of(found)) / 4), F.lit(5)).cast("string"),
                             F.when(found.contains(" "), "b").when(found.rlike("[().-]"), "p").otherwise("0"),
                             F.when(found.rlike("^[0-9(+]"), F.left(found, F.lit(1))).otherwise("a"),
                             left, a["right"], words).alias("traits"))
            return let(around, described_by)
        near = {"card": lambda s: F.length(digits_of(s["found"])).between(13, 19), "phone": lambda s: F.length(digits_of(s["found"])).between(8, 15)}
        strict = F.transform(F.filter(match_spans(text, FORMATS[kind]), near.get(kind, lambda s: F.lit(True))), lambda s: judged(s, _valid(kind, s["found"]), "s"))
        loose = F.transform(match_spans(text, LOOSE_FORMATS[kind]), lambda s: judged(s, _loose_form(kind, s["found"]), "l"))
        hint = F.contains(text, F.lit(HINTS[kind])) if kind in HINTS else text.rlike("[0-9]")
        return F.concat(F.when(hint, strict).otherwise(none), F.when(text.rlike(LOOSE_FORMATS[kind]), loose).otherwise(none))
    able = text.rlike(r"[0-9@]|[\[(](?:at|AT)[\])]")
    return F.when(able, F.concat(*[of(k, kind) for k, kind in enumerate(KINDS)])).otherwise(none)


def estimate_votes(counts: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """The probability that a span is personal data, for every vote pattern, by expectation-maximisation.

    Labelers have rates of their own for each kind: how often a vote is right
    about personal and about other spans.  No labeler may do worse than chance.
    Both outcomes count as equally likely before the votes, so that a table full of
    true spans doesn't carry the few doubtful ones along.
    """
    belief = {}
    for kind in {votes[0] for votes in counts}:
        own = {votes: n for votes, n in counts.items() if votes[0] == kind}
        rates = list(LABELERS.values())
        for _ in range(rounds):
            for votes in own:
                true = false = 1.0
                for vote, (if_true, if_false) in zip(votes[1:], rates, strict=True):
                    if vote != "0":
                        true *= if_true if vote == "+" else 1 - if_true
                        false *= if_false if vote == "-" else 1 - if_false
                belief[votes] = true / (true + false)
            for k, (if_true, if_false) in enumerate(LABELERS.values()):
                cast = [(votes[k + 1], n * belief[votes], n * (1 - belief[votes])) for votes, n in own.items() if votes[k + 1] != "0"]
                right = GUESS_VOTES * if_true + sum(t for vote, t, _ in cast if vote == "+")
                refused = GUESS_VOTES * if_false + sum(f for vote, _, f in cast if vote == "-")
                if_true = right / (GUESS_VOTES + sum(t for _, t, _ in cast))
                rates[k] = if_true, max(refused / (GUESS_VOTES + sum(f for _, _, f in cast)), 1 - if_true)
    return belief


def train_classifier(counts: dict[tuple[str, str], int], belief: dict[str, float], steps: int = 200) -> Callable[[str], float]:
    """A logistic model of a span's traits, fitted to the probabilities of the votes on such spans.

    ``counts`` has the number of spans for each pair of votes and traits.
    """
    features = lambda traits: [traits[0], *(f"{traits[0]}{k}{trait}" for k, trait in enumerate(traits[1:]))]
    place = {f: i for i, f in enumerate(sorted({f for _, traits in counts for f in features(traits)}))}
    seen = np.zeros((len(counts), len(place)))
    for row, (_, traits) in zip(seen, counts, strict=True):
        row[[place[f] for f in features(traits)]] = 1
    spans, wanted = np.array(list(counts.values()), float), np.array([belief[votes] for votes, _ in counts])
    # The slope of a logistic curve is at most a quarter, so these steps never overshoot.
    ridge, weights = 0.01, np.zeros(len(place))
    step = np.linalg.inv(seen.T @ (seen * spans[:, None]) / 4 + ridge * np.eye(len(place)))
    chance = lambda rows: 1 / (1 + np.exp(-rows @ weights))
    for _ in range(steps):
        weights += step @ (seen.T @ (spans * (wanted - chance(seen))) - ridge * weights)
    return lambda traits: float(1 / (1 + np.exp(-sum(weights[place[f]] for f in features(traits)))))


def accepted_traits(counts: dict[tuple[str, str], int]) -> list[str]:
    """The traits of spans outside the strict formats that the trained classifier takes for personal data."""
    votes = Counter()
    for (pattern, _), n in counts.items():
        votes[pattern] += n
    score = train_classifier(counts, estimate_votes(votes))
    return sorted(traits for traits in {t for _, t in counts} if traits[1] != "s" and score(traits) >= 0.5)


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``base_spans`` and ``personal_spans``, which replace columns of these names.

    Both are arrays of structs ``kind`` (place in ``KINDS``), ``start`` and
    ``end`` (characters, end exclusive), by start and then kind.  The first
    holds the strict formats; the second also the candidates that the trained
    classifier accepts and that touch no strict span.

    Null and empty texts have no spans.  Without candidates nothing is trained.
    """
    docs = docs.drop("base_spans", "personal_spans")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    counts = {(r["votes"], r["traits"]): r["count"] for r in docs.select(F.explode(candidate_spans(text)).alias("c"))
              .groupBy("c.votes", "c.traits").count().collect()}
    accepted = accepted_traits(counts) if counts else []
    bare = lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    order = lambda spans: F.transform(F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))), bare)
    docs = docs.withColumn("base_spans", order(strict_spans(text)))
    if not accepted:
        return docs.withColumn("personal_spans", F.col("base_spans"))
    apart = lambda c: ~F.exists("base_spans", lambda b: (c["start"] < b["end"]) & (b["start"] < c["end"]))
    more = F.transform(F.filter(candidate_spans(text), lambda c: c["traits"].isin(accepted) & apart(c)), bare)
    return docs.withColumn("personal_spans", F.array_distinct(order(F.concat("base_spans", more))))


def described(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every personal span of the text replaced by its kind in angle brackets.

    Spans that overlap are replaced together, under the kind of the first.
    All other columns and texts without spans stay as they are.
    """
    kinds = F.array(*[F.lit(f"<{k}>") for k in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("made"))
    def replace(state: Column, s: Column) -> Column:
        made = F.concat(state["made"], F.substr(F.col(text_col), state["at"] + 1, s["start"] - state["at"]), F.get(kinds, s["kind"]))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(s["start"] >= state["at"], made).otherwise(state["made"]).alias("made"))
    names = docs.columns
    aside = {c: free_name(docs, f"own_{c}") for c in names if c.lower() in ("base_spans", "personal_spans")}
    found = find_personal_data(docs.withColumnsRenamed(aside), text_col)
    done = let(F.aggregate("personal_spans", start, replace), lambda r: F.concat(r["made"], F.substr(F.col(text_col), r["at"] + 1, F.length(text_col))))
    return found.withColumn(text_col, F.when(F.size("personal_spans") > 0, done).otherwise(F.col(text_col))).select(
        *[F.col(aside.get(c, c)).alias(c) for c in names])
