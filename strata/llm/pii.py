"""Personal data: e-mail and IP addresses, payment cards and phone numbers.

Strict patterns with their checks (octets, check digit, number of digits) find
the certain spans.  They miss spans that run into their neighbours, such as a
phone number followed by a card number.  So looser generators propose further,
overlapping candidates, and boosted trees over a candidate's format and context,
trained on which candidates the strict patterns confirm, choose among them; a
threshold per kind, calibrated on held-out texts, selects.  Phone numbers in
national form have no strict pattern: there an area code in brackets or a word
such as "call" before the number confirms.

Everything runs as DataFrame expressions.  Training sees only how often each
combination of yes-or-no features occurs, which is a small table at any size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LOCAL = r"[A-Za-z0-9._%+-]"
# The strict pattern of each kind.  Possessive repeats keep long runs linear and match the same.
STRICT = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# The looser generator of each kind.
LOOSE = {
    "email": r"(?<![^\x20\x09-\x0D<(,;:\"'])[^\x20\x09-\x0D@<(,;:\"']{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}",
    "ip": r"(?<![0-9])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![A-Za-z0-9])(?:[0-9]{12,19}|[0-9]{4}(?:[\x20-][0-9]{4}){2,3}(?:[\x20-][0-9]{1,3})?)(?![A-Za-z0-9])",
    "phone": r"\+[0-9]{1,3}[\x20.-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[\x20.-]?[0-9]{2,4}){2,3}(?![0-9]|\.[0-9])"
             r"|(?<![\p{L}0-9+.,-])(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[\x20./-]?[0-9]{2,4}){2,3}(?![\p{L}0-9]|[.,-][0-9])",
}
OCTETS = r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9]?)(?:\.|$)){4}$"
SPAN = "array<struct<start: int, end: int, value: string>>"


def spans(text: Column, pattern: str) -> Column:
    """``start``, ``end`` (exclusive, in code points) and ``value`` of all matches."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def placed(found: Column) -> Column:
        steps = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), found,
                           lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found"))
        return F.aggregate(steps, start, lambda s, x: F.struct(
            (s["at"] + x["gap"] + F.length(x["value"])).alias("at"),
            F.concat(s["found"], F.array(F.struct((s["at"] + x["gap"]).alias("start"), (s["at"] + x["gap"] + F.length(x["value"])).alias("end"),
                                                  x["value"].alias("value")))).alias("found")), lambda s: s["found"])

    return F.get(F.transform(F.array(values), lambda v: F.when(F.size(v) > 0, placed(v)).otherwise(F.array().cast(SPAN))), F.lit(0))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether the check digit of a number is right."""
    single = F.split(F.reverse(digits), "")
    return F.aggregate(F.transform(single, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0))), F.lit(0), lambda total, n: total + F.coalesce(n, F.lit(0))) % 10 == 0


def confirmed(kind: str, value: Column) -> Column:
    """Whether a strict match passes its kind's check."""
    n = F.length(_digits(value))
    return {"email": F.lit(True), "ip": value.rlike(OCTETS), "card": n.between(12, 19) & luhn(_digits(value)), "phone": n.between(9, 15)}[kind]


# Yes-or-no features of a candidate with its ``value``, 16 characters ``before`` and 2 ``after`` it.
# None tells of digits close by: there the strict patterns fail, and the trees would learn that they do.
FEATURES = {
    "plus": lambda c: c["value"].startswith("+"),
    "brackets": lambda c: c["value"].contains("("),
    "spaces": lambda c: c["value"].contains(" "),
    "hyphens": lambda c: c["value"].contains("-"),
    "dots": lambda c: c["value"].contains("."),
    "many_digits": lambda c: F.length(_digits(c["value"])) >= 12,
    "checked": lambda c: c["checked"],
    "word_before": lambda c: c["before"].rlike(r"[\p{L}0-9_]$"),
    "word_after": lambda c: c["after"].rlike(r"^[\p{L}0-9_]"),
    "named": lambda c: c["before"].rlike("(?i)(mail|phone|tel|fax|call|card|visa|ip|address|contact)"),
    "called": lambda c: c["before"].rlike(r"(?i)\b(phone|telephone|tel|telefon|t[eé]l[eé]phone|tel[eé]fono|fax|call|mobile?)\b"),
}


def has(bits: Column, feature: str) -> Column:
    """Whether a candidate's ``bits`` say yes to a feature."""
    return bits.bitwiseAND(1 << list(FEATURES).index(feature)) != 0


def found(documents: DataFrame) -> DataFrame:
    """Every row's ``base`` spans, ``loose`` candidates with the ``bits`` of their features, and ``half`` (0 or 1, by text)."""
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def certain(kind: str) -> Column:
        passed = F.filter(spans(F.col("text"), STRICT[kind]), lambda s: confirmed(kind, s["value"]))
        return F.transform(passed, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end")))

    def candidates(kind: str) -> Column:
        def around(s: Column) -> Column:
            first = F.greatest(s["start"] - 15, F.lit(1))
            return F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end"), s["value"].alias("value"),
                            F.substring("text", first, s["start"] - first + 1).alias("before"),
                            F.substring("text", s["end"] + 1, F.lit(2)).alias("after"), confirmed(kind, s["value"]).alias("checked"))

        def bits(c: Column) -> Column:
            flags = [F.when(feature(c), 1 << i).otherwise(0) for i, feature in enumerate(FEATURES.values())]
            return F.struct(c["start"].alias("start"), c["kind"].alias("kind"), c["end"].alias("end"), sum(flags[1:], flags[0]).alias("bits"))

        return F.transform(F.transform(spans(F.col("text"), LOOSE[kind]), around), bits)

    return rows.select("doc_id", F.array_sort(F.concat(*map(certain, KINDS))).alias("base"),
                       F.concat(*map(candidates, KINDS)).alias("loose"), F.pmod(F.xxhash64("text"), F.lit(2)).alias("half"))


def boost(cells: list[tuple[int, int, int]], rounds: int = 20, rate: float = 0.4) -> list[tuple[int, int, list[float]]]:
    """Trees of depth two over feature bits, from (bits, candidates, confirmed) counts.

    A tree asks two features and adds one of four values, in the order neither,
    the second, the first, both.
    """
    scores, trees, n = {bits: 0.0 for bits, _, _ in cells}, [], len(FEATURES)
    for _ in range(rounds):
        best = None
        slopes = []
        for bits, count, right in cells:
            p = 1 / (1 + math.exp(-scores[bits]))
            slopes.append((bits, right - count * p, count * p * (1 - p)))
        for a in range(n):
            for b in range(a + 1, n):
                g, h = [0.0] * 4, [1.0] * 4
                for bits, slope, bend in slopes:
                    leaf = 2 * (bits >> a & 1) + (bits >> b & 1)
                    g[leaf] += slope
                    h[leaf] += bend
                gain = sum(x * x / y for x, y in zip(g, h, strict=True))
                if best is None or gain > best[0]:
                    best = gain, a, b, [rate * x / y for x, y in zip(g, h, strict=True)]
        _, a, b, values = best
        trees.append((a, b, values))
        for bits in scores:
            scores[bits] += values[2 * (bits >> a & 1) + (bits >> b & 1)]
    return trees


def evaluate(trees: list[tuple[int, int, list[float]]], bits: int) -> float:
    return sum(values[2 * (bits >> a & 1) + (bits >> b & 1)] for a, b, values in trees)


def threshold(scored: list[tuple[float, int, int]], precision: float) -> float:
    """The lowest score from which on at least ``precision`` of the candidates are confirmed; infinite if none."""
    lowest, count, right = math.inf, 0, 0
    for score, n, ok in sorted(scored, reverse=True):
        count, right = count + n, right + ok
        if right >= precision * count and count:
            lowest = score
    return lowest


def detect(documents: DataFrame, precision: float = 0.95) -> DataFrame:
    """``doc_id``, ``base`` and ``spans`` of every row: arrays of ``start``, ``kind`` and ``end``, sorted.

    ``kind`` is a place in ``KINDS``; ``end`` is exclusive and both count code
    points.  ``base`` holds the certain spans, ``spans`` also what the trees add;
    an addition never overlaps a certain span of its kind.  A null or empty text
    has no spans.  Without examples to learn from nothing is added.
    """
    rows = found(documents)
    same = F.exists("base", lambda b: (b["kind"] == F.col("c.kind")) & (b["start"] == F.col("c.start")) & (b["end"] == F.col("c.end")))
    bits = F.col("c.bits")
    national = (F.col("c.kind") == KINDS.index("phone")) & ~has(bits, "plus") & has(bits, "checked") & (has(bits, "brackets") | has(bits, "called"))
    examples = rows.select("base", "half", F.explode("loose").alias("c")).select("half", "c.kind", "c.bits", (same | national).alias("right"))
    cells = examples.groupBy("kind", "half", "bits").agg(F.count("*").alias("n"), F.count_if("right").alias("right")).collect()

    def selected(c: Column) -> Column:
        chosen = F.lit(False)
        for kind in range(len(KINDS)):
            half = [[(x["bits"], x["n"], x["right"]) for x in cells if x["kind"] == kind and x["half"] == h] for h in (0, 1)]
            if not half[0]:
                continue
            trees = boost(half[0])
            least = threshold([(evaluate(trees, bits), n, right) for bits, n, right in half[1]], precision)
            if least < math.inf:
                # Trees see bits alone, so the selected combinations can be listed.
                wanted = [bits for bits in sorted({x["bits"] for x in cells if x["kind"] == kind}) if evaluate(trees, bits) >= least]
                chosen |= (c["kind"] == kind) & c["bits"].isin(wanted)
        return chosen

    apart = lambda c: ~F.exists("base", lambda b: (b["kind"] == c["kind"]) & (b["start"] < c["end"]) & (c["start"] < b["end"]))
    added = F.transform(F.filter("loose", lambda c: selected(c) & apart(c)),
                        lambda c: F.struct(c["start"].alias("start"), c["kind"].alias("kind"), c["end"].alias("end")))
    return rows.select("doc_id", "base", F.array_sort(F.concat("base", added)).alias("spans"))


def listed(spans: str | Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans merge into the first."""
    names = F.array(*map(F.lit, KINDS))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(s: Column, x: Column) -> Column:
        mark = F.concat(F.substring(text, s["at"] + 1, x["start"] - s["at"]), F.lit("["), F.get(names, x["kind"]), F.lit("]"))
        return F.struct(F.greatest(s["at"], x["end"]).alias("at"), F.when(x["start"] >= s["at"], F.concat(s["out"], mark)).otherwise(s["out"]).alias("out"))

    return F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
