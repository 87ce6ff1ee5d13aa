"""Find secrets in texts by their form and by how random they are.

Three patterns find assigned passwords and tokens, access keys and long
hexadecimal strings.  Other long strings of letters and digits get a battery of
tests: whether all letters of their encoding are equally frequent (chi-squared),
whether high and low letters alternate as by chance (runs), and whether a
letter depends on the one before it (serial correlation).

A string that could be random is reported.  So that strings aren't cleared by
chance, clearing is held to a false-discovery rate: among the strings of one
length class that the tests clear as ordinary, at most a share of ``LEVEL`` is
expected to be random.  Only built-in column functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chorus.llm.common import materialize



def run_of(marks: str) -> str:
    """Pattern of a whole run of 24 or more letters, digits and ``marks`` that holds a digit and a letter."""
    return (f"(?<![A-Za-z0-9{marks}])(?=[A-Za-z{marks}]*+[0-9])(?=[0-9{marks}]*+[A-Za-z])"
            f"[A-Za-z0-9{marks}]{{24,}}+")


PATTERNS = {  # in the order in which spans with equal starts are listed
    "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "random": run_of("+/_=-"),
}
BASE = ["assign", "access", "hex"]
PADDING = "(?:=++(?![A-Za-z0-9+/_-]))?"
RUNS = {  # a name or path beside a random value makes the whole look ordinary, so the parts are tested too
    "whole": PATTERNS["random"], "value": run_of("+/_-") + PADDING, "part": run_of("+_-") + PADDING,
}
MIN_ASSIGNED = 6
LEVEL = 0.05
LOG_STEPS = 20  # steps of a p-value's decimal logarithm that are told apart
UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
ENCODINGS = [  # the first that holds all letters of a string is taken for its encoding
    ("^[0-9a-f]+$", DIGITS + LOWER[:6]), ("^[0-9A-F]+$", DIGITS + UPPER[:6]), ("^[A-Z2-7]+=*$", UPPER + DIGITS[2:8]),
    ("^[0-9a-z]+$", DIGITS + LOWER), ("^[0-9A-Z]+$", DIGITS + UPPER), ("^[0-9A-Za-z]+$", UPPER + LOWER + DIGITS),
    ("^[0-9A-Za-z+/]+=*$", UPPER + LOWER + DIGITS + "+/"), ("", UPPER + LOWER + DIGITS + "-_"),
]


def spans(cut: str, found: str) -> Column:
    """``start, end, value`` of each match, from the texts between matches and the matches."""
    return F.expr(f"""aggregate(
        zip_with(slice({cut}, 1, size({found})), {found}, (c, f) -> struct(c as cut, f as found)),
        struct(0 as at, cast(array() as array<struct<start: int, end: int, value: string>>) as spans),
        (a, x) -> struct(a.at + length(x.cut) + length(x.found) as at, array_append(a.spans, struct(
            a.at + length(x.cut) as start, a.at + length(x.cut) + length(x.found) as end, x.found as value)) as spans)
        ).spans""")


def match_all(texts: DataFrame, column: str, patterns: dict[str, str]) -> DataFrame:
    """``texts`` with the ``spans`` of each pattern in a column of its name."""
    cuts = texts.select("*", *(F.split(column, F.lit(p), -1).alias(f"cut_{k}") for k, p in patterns.items()))
    matched = cuts.select("*", *(F.when(F.size(f"cut_{k}") > 1, F.regexp_extract_all(column, F.lit(p), F.lit(0)))
                                 .otherwise(F.array().cast("array<string>")).alias(f"found_{k}")
                                 for k, p in patterns.items()))
    return matched.select(*texts.columns, *(spans(f"cut_{k}", f"found_{k}").alias(k) for k in patterns))


def tail(z: str) -> str:
    """SQL for the chance of a normal value above ``z``."""
    return f"1 / (1 + exp(1.5976 * least({z}, 12) + 0.07056 * pow(least({z}, 12), 3)))"


def p_values(strings: str) -> Column:
    """``start, end, length, p``: the smallest p-value of the battery, corrected for three tests."""
    encoding = " ".join(f"when x.value rlike '{pattern}' then '{letters}'" for pattern, letters in ENCODINGS)
    coded = f"transform({strings}, x -> struct(x.start, x.end, x.value, case {encoding} end as letters))"
    coded = f"""transform({coded}, x -> struct(x.start, x.end, length(x.letters) as k, transform(
        split(trim(trailing '=' from x.value), ''), c -> instr(x.letters, c)) as s))"""
    summed = f"""transform({coded}, x -> struct(x.start, x.end, x.k, size(x.s) as n,
        aggregate(transform(sequence(1, x.k), c -> size(filter(x.s, i -> i = c))), 0L, (a, c) -> a + c * c) as squares,
        size(filter(x.s, (v, i) -> i > 0 and (v > x.k / 2) != (x.s[i - 1] > x.k / 2))) as changes,
        aggregate(x.s, 0D, (a, v) -> a + pow(v - (x.k + 1) / 2, 2)) as spread,
        aggregate(transform(x.s, (v, i) -> if(i = 0, 0D, (v - (x.k + 1) / 2) * (x.s[i - 1] - (x.k + 1) / 2))),
                  0D, (a, v) -> a + v) as products))"""
    uneven = "(x.k * x.squares / x.n - x.n - (x.k - 1)) / sqrt(2 * (x.k - 1) * (x.n - 1) / x.n)"
    runs = "abs(x.changes - (x.n - 1) / 2) / sqrt((x.n - 1) / 4)"
    serial = "abs(x.products / x.spread) * sqrt(x.n)"
    p = f"least(1D, 3 * least({tail(uneven)}, 2 * {tail(runs)}, 2 * {tail(serial)}))"
    return F.expr(f"transform({summed}, x -> struct(x.start, x.end, x.n as length, {p} as p))")


def length_class(length: str) -> str:
    """SQL for the class of a length: the tests see more in longer strings, so each doubling stands alone."""
    return f"cast(floor(log2({length} / 24 + 1e-9)) as int)"


def cleared_below(strings: DataFrame) -> dict[int, float]:
    """For each length class, the p-value up to which strings are cleared (Benjamini and Hochberg).

    ``strings`` has a row for each tested string.  P-values are counted in
    steps, each standing for its upper end, so few rows remain to be ranked.
    """
    steps = (strings.select(F.expr(length_class("length")).alias("class"),
                            F.expr(f"cast(floor(-log10(greatest(p, 1e-30)) * {LOG_STEPS}) as int)").alias("step"))
             .groupBy("class", "step").count())
    lower = Window.partitionBy("class").orderBy(F.desc("step"))
    everything = Window.partitionBy("class")
    top = F.pow(F.lit(10.0), -F.col("step") / LOG_STEPS)
    passed = (steps.select("class", top.alias("p"), F.sum("count").over(lower).alias("rank"),
                           F.sum("count").over(everything).alias("m"))
              .where(F.col("p") <= LEVEL * F.col("rank") / F.col("m")))
    return {r["class"]: r["p"] for r in passed.groupBy("class").agg(F.max("p").alias("p")).collect()}


def find_secrets(docs: DataFrame, carry: list[str]) -> DataFrame:
    """Spans of secrets in every text.

    ``docs`` needs ``text``; the columns in ``carry`` are returned in the
    struct ``doc``, so their names can't clash.  ``base`` and ``found`` list
    ``start, kind, end`` (code points, end exclusive; ``kind`` is the place in
    ``PATTERNS``) by start and kind: the spans of the three patterns, and those
    with the random strings in what they leave of the text.  Of random strings
    within each other the longest is listed.  Null and empty texts have no
    spans; repeated rows are searched each on its own.
    """
    texts = docs.select(F.struct(*carry).alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    found = match_all(texts, "text", {k: PATTERNS[k] for k in BASE}).withColumn("assigned", F.when(
        F.size("assign") > 0, F.regexp_extract_all("text", F.lit(PATTERNS["assign"]), F.lit(2)))
        .otherwise(F.array().cast("array<string>")))
    found = found.withColumn("assign", F.expr(f"""transform(
        filter(arrays_zip(assign, assigned), x -> length(x.assigned) >= {MIN_ASSIGNED}), x -> x.assign)"""))
    listed = ", ".join(f"transform({k}, s -> struct(s.start as start, {i} as kind, s.end as end))"
                       for i, k in enumerate(BASE))
    found = found.select("doc", "text", F.expr(f"array_sort(concat({listed}))").alias("base"))
    rest = F.when(F.size("base") > 0, F.expr("""aggregate(base, struct('' as text, 0 as at),
        (a, s) -> if(s.end <= a.at, a, struct(concat(a.text, substr(text, a.at + 1, greatest(s.start - a.at, 0)),
                     repeat(' ', s.end - greatest(s.start, a.at))) as text, s.end as at)),
        a -> concat(a.text, substr(text, a.at + 1)))""")).otherwise(F.col("text"))
    found = match_all(found.select("doc", "base", rest.alias("rest")), "rest", RUNS)
    found = found.withColumn("random", F.expr(f"""transform(array(sort_array(concat({', '.join(RUNS)}))),
        runs -> filter(runs, (r, i) -> i = 0 or r != runs[i - 1]))[0]"""))
    tested = materialize(found.select("doc", "base", p_values("random").alias("random")), "secrets")
    limits = cleared_below(tested.select(F.explode("random").alias("r")).select("r.*"))
    limit = " ".join(f"when {c} then {p!r}D" for c, p in limits.items())
    limit = f"case {length_class('r.length')} {limit} else 0D end" if limits else "0D"
    secret = F.expr(f"transform(filter(random, r -> r.p > {limit}), "
                    f"r -> struct(r.start as start, {len(BASE)} as kind, r.end as end))")
    # By start, longest first, a string lies within another if an earlier one ends no sooner.
    widest = F.expr("""aggregate(sort_array(transform(secret, s -> struct(s.start as start, -s.end as back, s as span))),
        struct(0 as end, cast(array() as array<struct<start: int, kind: int, end: int>>) as kept),
        (a, s) -> if(s.span.end <= a.end, a, struct(s.span.end as end, array_append(a.kept, s.span) as kept)),
        a -> a.kept)""")
    return (tested.select("doc", "base", secret.alias("secret"))
            .select("doc", "base", F.array_sort(F.concat("base", widest)).alias("found")))


def listing(found: str) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    kinds = ", ".join(f"'{k}'" for k in PATTERNS)
    return F.expr(f"array_join(transform({found}, s -> concat_ws(':', array({kinds})[s.kind], s.start, s.end)), ',')")


def without_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; overlapping ones become one mark."""
    found = find_secrets(docs, docs.columns)
    text = F.expr(f"""aggregate(found, struct('' as text, 0 as at),
        (a, s) -> if(s.start < a.at, struct(a.text as text, greatest(a.at, s.end) as at),
                     struct(concat(a.text, substr(doc.text, a.at + 1, s.start - a.at), '{mark}') as text, s.end as at)),
        a -> concat(a.text, substr(doc.text, a.at + 1)))""")
    cleaned = F.when(F.size("found") > 0, text).otherwise(F.col("doc.text"))
    return found.select(F.col("doc").withField("text", cleaned).alias("doc")).select("doc.*")
