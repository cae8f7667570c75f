"""Quality rules as a ledger of failure bits.

Every rule is evaluated once for each text.  The ledger keeps the
measurements and one bit for each rule failed.  A policy is a set of rules,
so applying one, or asking what a rule costs, only needs the bits.
Everything here is Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placestats.llm.batches import quoted, without

SPACE = "[ \\t-\\r]+"
SYMBOLS = "#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_exclamations"]


def bound(value: Column, fn: Callable[[Column], Column]) -> Column:
    """``fn(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), fn), F.lit(0))


def repeat_words(words: Column) -> Column:
    """Words inside runs of three that occur at least twice in the text.

    Runs are compared by 64-bit hashes.  They are sorted with their places,
    so equal runs meet; the places that they cover are then added up.
    """

    def runs(h: Column) -> Column:
        return F.transform(
            F.slice(h, 1, F.greatest(F.size(h) - 2, F.lit(0))),
            lambda a, i: F.struct(F.xxhash64(a, F.get(h, i + 1), F.get(h, i + 2)).alias("run"), i.alias("at")),
        )

    def again(s: Column) -> Column:
        return F.filter(
            s,
            lambda x, i: F.coalesce(F.get(s, i - 1)["run"] == x["run"], F.lit(False))
            | F.coalesce(F.get(s, i + 1)["run"] == x["run"], F.lit(False)),
        )

    places = F.sort_array(F.transform(bound(F.sort_array(bound(F.transform(words, lambda w: F.xxhash64(w)), runs)), again), lambda x: x["at"]))
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
    return F.aggregate(
        places,
        start,
        lambda acc, at: F.struct(at.alias("last"), (acc["n"] + F.least(F.lit(3), at - acc["last"])).alias("n")),
        lambda acc: acc["n"],
    )


def measurements(text: Column) -> Column:
    """A struct of MEASURES, all long, for a text; a null text counts as empty."""

    def of(t: Column) -> Column:
        symbols, exclamations = (F.length(t) - F.length(F.translate(t, chars, "")) for chars in (SYMBOLS, "!"))
        lines = F.filter(F.split(t, "\n"), lambda x: x.rlike("[^ \\t-\\r]"))
        by_words = bound(
            F.array_remove(F.split(t, SPACE), ""),
            lambda w: F.struct(F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"), repeat_words(w).alias("again")),
        )
        return bound(
            F.struct(by_words.alias("w"), bound(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("kinds"))).alias("l")),
            lambda m: F.struct(
                *[
                    v.cast("long").alias(k)
                    for k, v in zip(
                        MEASURES,
                        [m["w"]["n"], m["w"]["chars"], symbols, m["l"]["n"], m["l"]["n"] - m["l"]["kinds"], m["w"]["again"], exclamations],
                        strict=True,
                    )
                ]
            ),
        )

    return bound(F.coalesce(text, F.lit("")), of)


#: Rule names in the order of their bits, each with the SQL condition of failing.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "exclamations": "10 * n_exclamations > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
}
#: Policies by version: the rules that reject a text.
POLICIES = {
    "base": ["too_few_words", "repeated_words"],
    "2": list(RULES),
}


def bits(rules: list[str]) -> int:
    return sum(1 << list(RULES).index(r) for r in rules)


def ledger(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the MEASURES and ``failed_rules``, a bit for each of RULES.

    The measurements are computed in one step before any rule reads them.
    Existing columns of those names are replaced; the text is dropped.
    """
    kept = without(df, [*MEASURES, "failed_rules", text, "_m"])
    rows = df.select(*[F.col(quoted(c)) for c in kept.columns], F.explode(F.array(measurements(F.col(quoted(text))))).alias("_m"))
    rows = rows.select(*[F.col(quoted(c)) for c in kept.columns], "_m.*")
    failed = F.lit(0).cast("long")
    for i, condition in enumerate(RULES.values()):
        failed = failed.bitwiseOR(F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)).cast("long"))
    return rows.withColumn("failed_rules", failed)


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(bits(POLICIES[policy]))) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: rows that fail it, and rows that only it
    rejects, which leaving it out would bring back."""
    mask = bits(POLICIES[policy])
    own = F.col("failed_rules").bitwiseAND(F.lit(mask))
    counts = rows.groupBy(own.alias("bits")).count()
    names = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(bits([r])).alias("bit")) for r in POLICIES[policy]])).alias("r")
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (
        counts.select("bits", "count", names)
        .groupBy("r.rule")
        .agg(
            F.sum(F.when(hit, F.col("count")).otherwise(0)).alias("failing"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("only_this"),
        )
    )
