"""Quality rules whose cutoffs are proven on labelled documents to reject few good ones.

Each text gets a few surface measures. A document that fails the base rule (too short, or mostly
repeated phrases) goes. For the rest, each measure has candidate cutoffs. Within each stratum (a
language), labelled bad and unlabelled documents set an order of ever stricter rules, and labelled good
ones test them in that order: an exact binomial test must show that all cutoffs of a rule together
reject at most a given share of good documents. The last rule before the first failure is used. As the order
is fixed beforehand, no rule's test has to allow for the others. A stratum whose labels prove no rule
keeps its documents: with four languages and a share of 2 %, a proof takes 217 good documents.

Everything is computed by Spark SQL functions; arrays stay inside their row, so no text is shuffled.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.storage import settle

SPACE = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

#: Measures that reject above a cutoff, with the cutoffs that are tried.
CUTOFFS = {
    "symbol_share": (0.02, 0.05, 0.1, 0.2),
    "capital_share": (0.2, 0.4, 0.6, 0.8),
    "dup_line_share": (0.1, 0.2, 0.3, 0.5),
    "repeat_share": (0.1, 0.2, 0.3, 0.4),
}


def bound(value: Column, body) -> Column:
    """body(value) with value computed once; a plain reference would be computed anew for every use."""
    return F.element_at(F.transform(F.array(value), body), 1)


def shift_left(value: Column, bits: Column) -> Column:
    return F.call_function("shiftleft", value, bits)


def shift_right(value: Column, bits: Column) -> Column:
    return F.call_function("shiftright", value, bits)


def word_array(text: Column) -> Column:
    """The words of a text; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def repeated_words(words: Column) -> Column:
    """Number of words inside 3-word windows that occur at least twice in the text.

    A window is a 64-bit hash whose lowest bits hold its position, so one sort puts equal windows
    side by side with their positions.
    """

    def covered(keys: Column, bits: Column) -> Column:
        high = lambda i: shift_right(F.get(keys, i), bits)
        starts = F.filter(keys, lambda k, i: (shift_right(k, bits) == high(i - 1)) | (shift_right(k, bits) == high(i + 1)))
        places = F.sort_array(F.transform(starts, lambda k: k.bitwiseAND(shift_left(F.lit(1).cast("long"), bits) - 1)))
        added = F.aggregate(
            places,
            F.struct(F.lit(0).cast("long").alias("words"), F.lit(-3).cast("long").alias("last")),
            lambda a, p: F.struct((a["words"] + F.least(F.lit(3).cast("long"), p - a["last"])).alias("words"), p.alias("last")),
        )
        return added["words"]

    def of(w: Column) -> Column:
        bits = F.length(F.bin(F.size(w)))

        def keys(b: Column) -> Column:
            key = lambda x, i: shift_left(shift_right(F.xxhash64(F.get(w, i), F.get(w, i + 1), x), b), b).bitwiseOR(i.cast("long"))
            return F.sort_array(F.transform(F.slice(w, 3, F.greatest(F.size(w) - 2, F.lit(0))), key))

        return bound(bits, lambda b: bound(keys(b), lambda k: covered(k, b)))

    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(of(words))


def _length_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """One row of measures per document, with its stratum."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = bound(F.filter(F.split(text, "\n", -1), lambda x: F.length(F.translate(x, SPACES, "")) > 0), lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup")))
    counts = bound(word_array(F.col(text_col)), lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).alias("repeated")))
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(stratum_col).cast("string").alias("stratum"), counts.alias("words"), lines.alias("lines"),
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"), _length_of(text, SYMBOLS).cast("long").alias("n_symbols"),
        _length_of(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ").cast("long").alias("n_capitals"),
    )
    share = lambda a, b: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0))
    return rows.select(
        "id", "stratum", F.col("words.n").alias("n_words"), "word_chars", "n_symbols", F.col("lines.dup").cast("long").alias("n_dup_lines"), F.col("words.repeated").alias("n_repeat_words"),
        share("n_symbols", "word_chars").alias("symbol_share"), share("n_capitals", "word_chars").alias("capital_share"), share("lines.dup", "lines.n").alias("dup_line_share"), share("words.repeated", "words.n").alias("repeat_share"),
    )


def binomial_tail(n: Column, k: Column, rate: float) -> Column:
    """Natural logarithm of P(X <= k) for X ~ Binomial(n, rate) and k below n * rate.

    The largest term is taken by logarithms, the others relative to it, so that nothing underflows.
    """
    steps = F.when(k > 0, F.sequence(k, F.lit(1).cast("long"), F.lit(-1).cast("long"))).otherwise(F.array().cast("array<bigint>"))
    choose = F.aggregate(steps, F.lit(0.0), lambda s, j: s + F.log((n - j + 1) / j))
    sums = F.aggregate(
        steps,
        F.struct(F.lit(1.0).alias("sum"), F.lit(1.0).alias("term")),
        lambda a, i: bound(a["term"] * i * (1 - rate) / ((n - i + 1) * rate), lambda t: F.struct((a["sum"] + t).alias("sum"), t.alias("term"))),
    )
    return choose + k * F.log(F.lit(rate)) + (n - k) * F.log(F.lit(1 - rate)) + F.log(sums["sum"])


def _planned(cells: list[tuple[tuple[int, ...], dict[str, int]]], slack: float) -> list[tuple[tuple[int, ...], int]]:
    """Ever stricter rules, each with the number of good documents that it rejects.

    A rule has a position in the cutoffs of each measure, one past the last for none. Each step tightens one measure:
    the one that adds most bad documents for the unlabelled ones that it adds. Good documents have no say in
    the order, so that they can prove the rules one after the other.
    """
    most = [len(cutoffs) for cutoffs in CUTOFFS.values()]
    total = {kind: max(1, sum(n[kind] for _, n in cells)) for kind in ("bad", "unknown")}
    rule, lost, steps = tuple(most), 0, []
    while True:
        best = None
        for at in range(len(most)):
            for place in reversed(range(rule[at])):
                added = [n for over, n in cells if over[at] > place]
                bad, unknown = (sum(n[kind] for n in added) / total[kind] for kind in ("bad", "unknown"))
                if bad and (best is None or bad / (unknown + slack) > best[0]):
                    best = bad / (unknown + slack), at, place
        if best is None:
            return steps
        _, at, place = best
        lost += sum(n["good"] for over, n in cells if over[at] > place)
        cells = [(over, n) for over, n in cells if over[at] <= place]
        rule = (*rule[:at], place, *rule[at + 1 :])
        steps.append((rule, lost))


def choose_cutoffs(measured: DataFrame, labels: DataFrame, id_col: str = "doc_id", good_col: str = "quality", false_rejection: float = 0.02, error: float = 0.05) -> dict[str | None, dict[str, float]]:
    """The proven cutoffs of each stratum by measure; those of None hold for all strata that are not named.

    With probability 1 - error, no stratum loses more than the share `false_rejection` of its good
    documents. Every stratum with labels has cutoffs of its own; those without share one rule, which no label proves.
    """
    spark = measured.sparkSession
    marks = labels.where(F.col(id_col).isNotNull() & F.col(good_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.min(good_col).alias("good"))
    over = [sum((F.coalesce(F.col(m) > c, F.lit(False)).cast("int") for c in cutoffs), F.lit(0)).alias(m) for m, cutoffs in CUTOFFS.items()]
    kind = F.when(F.col("good") > 0, "good").when(F.col("good").isNotNull(), "bad").otherwise("unknown")
    counts = settle(measured.where(~base_failed()).join(marks, "id", "left").groupBy("stratum", kind.alias("kind"), *over).count())
    labelled = counts.where("stratum IS NOT NULL AND kind <> 'unknown'").select("stratum", F.lit(True).alias("own")).distinct()
    own = counts.join(labelled, "stratum", "left").withColumn("stratum", F.when(F.col("own"), F.col("stratum")))
    cells: dict[str | None, dict[tuple[int, ...], dict[str, int]]] = {None: {}}
    for stratum, kind, *over, n in own.groupBy("stratum", "kind", *CUTOFFS).agg(F.sum("count")).collect():  # at most 1,875 rows a stratum
        cells.setdefault(stratum, {}).setdefault(tuple(over), {"good": 0, "bad": 0, "unknown": 0})[kind] = n
    good = {stratum: sum(n["good"] for n in own.values()) for stratum, own in cells.items()}
    steps = [(stratum, rule, lost) for stratum, own in cells.items() for rule, lost in _planned(sorted(own.items()), false_rejection)]
    tried = spark.sql(
        "SELECT posexplode(from_json(:tests, 'array<struct<n: bigint, lost: bigint>>')) AS (step, test)",
        args={"tests": json.dumps([{"n": good[stratum], "lost": lost} for stratum, _, lost in steps])},
    ).select("step", F.col("test.n").alias("n"), F.col("test.lost").alias("lost"))
    allowed = error / max(1, sum(n > 0 for n in good.values()))
    tail = F.when(F.col("lost") < F.col("n") * false_rejection, binomial_tail(F.col("n"), F.col("lost"), false_rejection))
    proven = {step for step, in tried.where(tail <= math.log(allowed)).select("step").collect()}
    chosen: dict[str | None, dict[str, float]] = {stratum: {} for stratum in cells}
    stopped = set()
    for step, (stratum, rule, _) in enumerate(steps):
        if step not in proven:
            stopped.add(stratum)
        if stratum not in stopped:
            chosen[stratum] = {m: cutoffs[place] for (m, cutoffs), place in zip(CUTOFFS.items(), rule) if place < len(cutoffs)}
    return chosen


def base_failed() -> Column:
    """Fewer than 50 words, or more than half of them in repeated 3-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def quality_verdicts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang", good_col: str = "quality") -> DataFrame:
    """(id, measures, base_failed, kept) for every row of docs.

    labels has a row per labelled document: its id and 1 for good, 0 for bad; rows with a null are
    left out, and a document labelled twice counts as good only if both say so. A null or empty text
    has no words and fails. Without labels only the base rule rejects. Repeated rows stay repeated.
    """
    measured = settle(measure(docs, id_col, text_col, stratum_col))
    cutoffs = choose_cutoffs(measured.dropDuplicates(["id"]), labels, id_col, good_col)
    others, named = cutoffs.pop(None), list(cutoffs)
    over = F.lit(False)
    for m in CUTOFFS:
        limit = F.lit(others.get(m, math.inf))
        if named:
            own = F.map_from_arrays(F.lit(named), F.lit([cutoffs[stratum].get(m, math.inf) for stratum in named]))
            limit = F.coalesce(F.element_at(own, F.col("stratum")), limit)
        over = over | F.coalesce(F.col(m) > limit, F.lit(False))
    return measured.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"), (~base_failed() & ~over).alias("kept"), *CUTOFFS,
    )


def judge_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures and verdict of every document of a folder, with cutoffs proven on its labels."""
    return quality_verdicts(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/labels.parquet"))
