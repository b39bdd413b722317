"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one bit for each failed rule; a policy is a set of rules, so changing a
policy, comparing two, or asking what a rule costs never reads a text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"

# Rule name: whether a document with these measurements fails it.  A rule's place gives its bit.
RULES = {
    "few_words": lambda m: m["n_words"] < 10,
    "repeated_passages": lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"],
    "many_symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "stuttering": lambda m: 5 * m["n_stutters"] > m["n_words"],
    "repeated_lines": lambda m: 2 * m["n_dup_lines"] > m["n_lines"],
    "odd_word_length": lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 20 * m["n_words"]),
}
BASE = ("few_words", "repeated_passages")
# Policies by version: the rules that each enforces.
POLICIES = {
    1: BASE,
    2: tuple(RULES),
}


def rule_mask(rules) -> int:
    """The bits of some rules, by name."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def _covered(windows: Column, width: int) -> Column:
    """How many words lie in windows that occur twice or more."""

    def repeated(ordered: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(ordered, k)["w"] == x["w"], F.lit(False))
        return F.array_sort(F.transform(F.filter(ordered, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"]))

    def covered(places: Column) -> Column:
        return F.aggregate(F.transform(places, lambda p, k: F.least(F.lit(width), p - F.coalesce(F.get(places, k - 1), p - width))),
                           F.lit(0).cast("bigint"), lambda total, n: total + n)

    ordered = F.array_sort(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    places = F.get(F.transform(F.array(ordered), repeated), F.lit(0))
    return F.get(F.transform(F.array(places), covered), F.lit(0))


def ledger(documents: DataFrame, carry: str = "doc_id") -> DataFrame:
    """``carry`` (a column), the measurements and ``failures`` (a bit per rule) of every row.

    A null text counts as empty: all measurements are 0.  Repeated rows are
    measured each; an empty table gives an empty ledger.
    """
    text = F.coalesce("text", F.lit(""))
    spaced = documents.select(carry, text.alias("text"), F.trim(F.regexp_replace(text, SPACE + "+", " ")).alias("words"))
    word = "[^ ]++"
    windows = F.regexp_extract_all("words", F.lit(f"(?<![^ ])(?=({word}(?: {word}){{4}}))"), F.lit(1))
    stutters = F.regexp_extract_all("words", F.lit(rf"(?<![^ ])({word}) (?=\1(?![^ ]))"), F.lit(0))
    chars = F.length(F.replace("words", F.lit(" "), F.lit("")))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    line_counts = F.get(F.transform(F.array(lines), lambda x: F.struct(
        F.size(x).cast("bigint").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("repeated"))), F.lit(0))
    repeated = F.transform(F.array(windows), lambda x: F.when(F.size(F.array_distinct(x)) < F.size(x), _covered(x, 5)).otherwise(0))
    measured = F.struct(
        F.when(F.col("words") == "", 0).otherwise(F.length("words") - chars + 1).cast("bigint").alias("n_words"),
        chars.cast("bigint").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", "[#*$%&|<>]", ""))).cast("bigint").alias("n_symbols"),
        line_counts.alias("lines"), F.get(repeated, F.lit(0)).cast("bigint").alias("n_repeat_words"),
        F.size(stutters).cast("bigint").alias("n_stutters"))

    def flat(m: Column) -> Column:
        return F.struct(*[m[name].alias(name) for name in ("n_words", "word_chars", "n_symbols")], m["lines"]["repeated"].alias("n_dup_lines"),
                        m["lines"]["n"].alias("n_lines"), m["n_repeat_words"].alias("n_repeat_words"), m["n_stutters"].alias("n_stutters"))

    def judged(m: Column) -> Column:
        bits = [F.when(fails(m), 1 << bit).otherwise(0) for bit, fails in enumerate(RULES.values())]
        return m.withField("failures", sum(bits[1:], bits[0]))

    # Bound like this, a text is measured once even where a filter on the failures is pushed down to it.
    ledger = F.get(F.transform(F.transform(F.array(measured), flat), judged), F.lit(0))
    return spaced.select(carry, ledger.alias("measured")).select(carry, "measured.*")


def passes(policy: int = 2, failures: str | Column = "failures") -> Column:
    """Whether a document passes a policy, from its failure bits."""
    failures = F.col(failures) if isinstance(failures, str) else failures
    return failures.bitwiseAND(rule_mask(POLICIES[policy])) == 0


def ablations(ledger: DataFrame, policy: int = 2) -> DataFrame:
    """What each rule of a policy does: documents failing it, and those that only it rejects.

    Works on counts per combination of failed rules, which are few.
    """
    combos = ledger.groupBy(F.col("failures").bitwiseAND(rule_mask(POLICIES[policy])).alias("bits")).count()
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(rule_mask([rule])).alias("bit")) for rule in POLICIES[policy]])
    count = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))
    return (combos.select("*", F.inline(rules)).groupBy("rule")
            .agg(count(F.col("bits").bitwiseAND(F.col("bit")) != 0).alias("failed"),
                 count(F.col("bits") == F.col("bit")).alias("rejected_alone")))


def reject(documents: DataFrame, policy: int = 2) -> DataFrame:
    """The rows of ``documents`` that pass a policy, with their columns unchanged.

    The verdict comes from the row's own text, so nothing is joined.  Texts that
    are null or empty fail.
    """
    packed = documents.select(F.struct("*").alias("row")).select("row", F.col("row.text").alias("text"))
    return ledger(packed, "row").where(passes(policy)).select("row.*")
