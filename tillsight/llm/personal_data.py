"""Personal data and credentials in texts, in DataFrame operations only.

Emails, addresses of machines, card and phone numbers follow fixed patterns and checks.
Credentials do not: a long mixed token may be a key or a harmless checksum. For those,
several weak labelers vote (key shapes, a word list, the text around, the characters).
Expectation-maximisation estimates how reliable each labeler is from how they agree, over
all candidates. The estimate then trains a classifier that decides about each span.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import chain
from math import exp, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.columns import text_or_empty
from tillsight.session import write_and_read

KINDS = ("email", "ip", "card", "phone", "credential")

# Words that name a credential, and words that name harmless tokens of the same look.
SECRET_WORDS = "password|passwd|pwd|secret|token|apikey|api_key|access_key|credential|bearer|auth"
HARMLESS_WORDS = "sha1|sha256|md5|checksum|digest|commit|revision|isbn|version|build|serial"
# Each pattern matches what the plain one in the comment does, without trying a long run of
# characters again from each of its places.
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([ -]?[0-9])+ with 14 digits or more
    "card": r"[0-9](?:[ -]?[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    # Three or more long parts joined by dots, or 12 characters or more, letters and digits mixed, not part of an email
    "credential": r"(?<![A-Za-z0-9_/+.@-])(?:[A-Za-z0-9_-]{12,}+(?:\.[A-Za-z0-9_-]{4,}+){2,}+"
    r"|(?=[A-Za-z_/+-]*+[0-9])(?=[0-9_/+-]*+[A-Za-z])[A-Za-z0-9_/+-]{12,}+)(?!@|\.[A-Za-z0-9])",
}
# Any value after a word that names a credential, but for emails. Looking back is slow, so only texts with such a word get it.
NAMED_VALUE = (
    r"(?<![A-Za-z0-9])(?=[^\s\"'<>=:,;.()\[\]{}|`-])"
    rf"(?<=(?i:{SECRET_WORDS})[^A-Za-z0-9]{{1,6}})(?![A-Za-z0-9._%+-]++@[A-Za-z0-9-]++\.)[^\s\"'<>`]+(?<![.,;:)\]}}])"
)
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
AROUND = 24  # characters before a span that labelers see

KEY_SHAPES = r"^(?:(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{20,}|sk-[A-Za-z0-9_-]{16,}|xox[abprs]-[A-Za-z0-9-]{10,}|eyJ[A-Za-z0-9_-]+(?:\.[A-Za-z0-9_-]+){2,})$"
NO_VALUES = "^(?i:null|none|nil|true|false|undefined|required|[*]+)$"

# Labelers vote 1 yes, 0 no or null for no opinion. First guess of how often each says yes
# about true and about false spans.
VOTES = {"shape": (0.9, 0.02), "word": (0.9, 0.1), "context": (0.6, 0.3), "characters": (0.8, 0.2)}
TRAITS = ("known_shape", "secret_word", "harmless_word", "assigned", "many_digits", "long", "capitals_only")


def spans(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All spans of each row of ``df``: ``doc_id, found``, an array of ``start, rank, end, kind``.

    Positions count code points and ends are exclusive; ``rank`` is the kind's place in
    ``KINDS``. Null, empty and clean texts have an empty array. Rows with the same id each give
    a row; other columns are ignored; an empty table gives an empty result.
    """
    text = text_or_empty(text_col)
    matches = df.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), *_matches(text)
    )
    texts = write_and_read(matches, "span-matches")
    # One row per match; ``gap`` is the text length between it and the match before.
    each = texts.select("row", F.explode(F.concat(*KINDS)).alias("m")).select("row", "m.*")
    so_far = Window.partitionBy("row", "rank").orderBy("nth")
    end = F.sum(F.col("gap") + F.length("value")).over(so_far)
    placed = each.withColumn("end", end).withColumn("start", F.col("end") - F.length("value"))
    digits = F.regexp_replace("value", "[^0-9]", "")
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("rank") + 1)
    valid = (
        F.when(kind == "ip", F.col("value").rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
        .when(kind == "card", F.length(digits).between(14, 19) & F.call_function("luhn_check", digits))
        .when(kind == "phone", F.length(digits).between(10, 15))
        .otherwise(True)
    )
    checked = write_and_read(placed.where(valid).withColumn("kind", kind), "spans")
    candidates = checked.where("kind = 'credential'").select("*", *_votes(), *_traits())
    accepted = candidates.where(_chance(learn(candidates)) > 0.5)
    per_text = (
        checked.where("kind <> 'credential'")
        .unionByName(accepted.select(checked.columns))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("start", "rank", "end", "kind"))).alias("found"))
    )
    nothing = F.array().cast(per_text.schema["found"].dataType)
    return texts.select("row", "doc_id").join(per_text, "row", "left").select("doc_id", F.coalesce("found", nothing).alias("found"))


def personal_data(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, counts of the four fixed kinds, a digest of their spans, and all spans as text."""
    written = lambda found: F.array_join(
        F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    fixed = F.filter("found", lambda s: s["kind"] != "credential")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return spans(df, id_col, text_col).select(
        "doc_id",
        *map(count, KINDS[:4]),
        F.sha2(written(fixed), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"),
    )


def _matches(text: Column) -> list[Column]:
    """For each kind an array of its matches with the text length before each."""
    digit, small = text.rlike("[0-9]"), F.lower(text)
    named = reduce(Column.__or__, [F.contains(small, F.lit(w)) for w in SECRET_WORDS.split("|")])
    possible = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+")), "credential": digit | named}
    columns = []
    for rank, kind in enumerate(KINDS):
        pattern = F.lit(PATTERNS[kind])
        if kind == "credential":
            pattern = F.when(named, F.lit(f"{NAMED_VALUE}|{PATTERNS[kind]}")).otherwise(pattern)
        might = possible.get(kind, digit)
        found = F.when(might & F.rlike(text, pattern), F.regexp_extract_all(text, pattern, F.lit(0)))
        between = F.when(found.isNotNull(), F.split(text, pattern, -1))
        pieces = F.transform(between, lambda p: F.struct(F.length(p).alias("gap"), F.right(p, F.lit(AROUND)).alias("before")))
        item = _item(rank)
        zipped = F.arrays_zip(found.alias("found"), F.slice(pieces, 1, F.size(found)).alias("pieces"))
        nothing = F.array().cast("array<struct<rank:int,nth:int,value:string,gap:int,before:string>>")
        columns.append(F.coalesce(F.transform(zipped, item), nothing).alias(kind))
    return columns


def _item(rank: int) -> Callable[[Column, Column], Column]:
    return lambda z, nth: F.struct(
        F.lit(rank).alias("rank"),
        nth.alias("nth"),
        z["found"].alias("value"),
        z["pieces"]["gap"].alias("gap"),
        z["pieces"]["before"].alias("before"),
    )


def _traits() -> list[Column]:
    before, value = F.lower("before"), F.col("value")
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    assigned = before.rlike(r"[=:]\s*[\"']?$")
    # A plain word after "password " only carries the sentence on; after "password=" it is a value.
    valued = (assigned | value.rlike("[^A-Za-z-]")) & ~value.rlike(NO_VALUES)
    return [
        value.rlike(KEY_SHAPES).alias("known_shape"),
        (before.rlike(rf"(?:{SECRET_WORDS})[^a-z0-9]{{0,6}}$") & valued).alias("secret_word"),
        before.rlike(rf"(?:{HARMLESS_WORDS})[^a-z0-9]{{0,6}}$").alias("harmless_word"),
        assigned.alias("assigned"),
        (3 * digits >= F.length(value)).alias("many_digits"),
        (F.length(value) >= 20).alias("long"),
        (~value.rlike("[a-z]")).alias("capitals_only"),
    ]


def _votes() -> list[Column]:
    trait = dict(zip(TRAITS, _traits()))
    votes = (
        F.when(trait["known_shape"], 1),
        F.when(trait["secret_word"], 1).when(trait["harmless_word"], 0),
        F.when(trait["assigned"], 1).otherwise(0),
        F.when(trait["many_digits"] | trait["known_shape"], 1).otherwise(0),
    )
    return [v.alias(f"vote_{name}") for v, name in zip(votes, VOTES)]


def learn(candidates: DataFrame) -> dict[str, float]:
    """Weights of the span classifier. Reads counts of equal votes and traits, of which
    there are at most 3**4 * 2**7 whatever the number of candidates."""
    votes = [f"vote_{v}" for v in VOTES]
    rows = [(r[: len(votes)], r[len(votes) : -1], r[-1]) for r in candidates.groupBy(*votes, *TRAITS).count().collect()]
    return fit_classifier([r[1:] for r in rows], estimate([(r[0], r[2]) for r in rows]))


def estimate(rows: list[tuple[tuple, int]], rounds: int = 50) -> list[float]:
    """Chance that each pattern of votes is a true span, by expectation-maximisation over how
    often each labeler says yes about true and false spans. The first guess keeps the weight of
    a tenth of the candidates, so a rare pattern cannot turn a labeler around."""
    total = sum(n for _, n in rows)
    guess = 50 + total / 10
    rates, prior = list(VOTES.values()), 0.5
    for _ in range(rounds):
        chance = []
        for votes, _ in rows:
            odds = log(prior / (1 - prior))
            for vote, (hit, alarm) in zip(votes, rates):
                if vote is not None:
                    odds += log(hit / alarm) if vote else log((1 - hit) / (1 - alarm))
            chance.append(1 / (1 + exp(-odds)))
        prior = (sum(p * n for p, (_, n) in zip(chance, rows)) + guess / 2) / (total + guess)
        rates = []
        for k, first in enumerate(VOTES.values()):
            said = [(p, v[k], n) for p, (v, n) in zip(chance, rows) if v[k] is not None]
            hits, true = sum(n * p * v for p, v, n in said), sum(n * p for p, v, n in said)
            alarms, false = sum(n * (1 - p) * v for p, v, n in said), sum(n * (1 - p) for p, v, n in said)
            rates.append(((guess * first[0] + hits) / (guess + true), (guess * first[1] + alarms) / (guess + false)))
    return chance


def fit_classifier(rows: list[tuple[tuple, int]], chance: list[float], rounds: int = 500) -> dict[str, float]:
    """Logistic regression of the estimated chances on the traits, by gradient descent.
    Patterns weigh by the logarithm of their count, so common ones do not drown rare ones."""
    names = ("", *TRAITS)  # the first is the constant
    weights = dict.fromkeys(names, 0.0)
    total = sum(log(1 + n) for _, n in rows) or 1
    for _ in range(rounds):
        slope = dict.fromkeys(names, 0.0)
        for (traits, n), p in zip(rows, chance):
            on = [name for name, t in zip(names, chain([True], traits)) if t]
            wrong = p - 1 / (1 + exp(-sum(weights[name] for name in on)))
            for name in on:
                slope[name] += log(1 + n) * wrong / total
        weights = {name: w + 2 * (slope[name] - 1e-3 * w) for name, w in weights.items()}
    return weights


def _chance(weights: dict[str, float]) -> Column:
    score = sum((F.col(t).cast("double") * weights[t] for t in TRAITS), F.lit(weights[""]))
    return 1 / (1 + F.exp(-score))
