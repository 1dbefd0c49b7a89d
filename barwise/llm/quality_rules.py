"""Quality rules: decision lists learned from labelled text statistics."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.common import SPACE, documents, durable, held_out

BLANKS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Shares of the labelled documents at which thresholds are tried.
QUANTILES = [0.01, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.65, 0.8, 0.85, 0.875, 0.9, 0.925, 0.95, 0.97, 0.98, 0.99]
#: A rule needs this precision on the documents that grew it and on those that pruned it, and this many of the former.
PRECISION, MIN_ROWS = 0.95, 5
MOST_RULES, MOST_CONDITIONS = 8, 3

#: A condition: a feature, whether it must exceed the threshold (else it must not), and the threshold.
Condition = tuple[str, bool, float]


def _count(text: str, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def _repeated_words(hashes: Column) -> Column:
    """Words that lie in a three-word window whose words occur again elsewhere in the text."""
    n = F.greatest(F.size(hashes) - 2, F.lit(0))
    pairs = F.zip_with(F.slice(hashes, 1, n), F.slice(hashes, 2, n), lambda a, b: F.xxhash64(a, b))
    windows = F.zip_with(pairs, F.slice(hashes, 3, n), lambda a, b: F.xxhash64(a, b))
    return F.when(n > 0, windows).otherwise(F.array().cast("array<bigint>"))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts over the whole text of each document: doc_id and the counts that rules are made of.

    Words are runs of characters other than ASCII white space. Null texts count as empty.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    words = texts.select("doc_id", "text", F.filter(F.split("text", f"{SPACE}+"), lambda w: w != "").alias("words"),
                         F.filter(F.split("text", "\n"), lambda x: F.length(F.translate(x, BLANKS, "")) > 0).alias("lines"))
    counts = words.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.length(F.translate("text", BLANKS, "")).cast("long").alias("word_chars"),
        _count("text", SYMBOLS).alias("n_symbols"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _count("text", UPPER).alias("n_upper"), _count("text", "!?").alias("n_marks"), _count("text", "0123456789").alias("n_digits"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    windows = counts.withColumn("windows", _repeated_words(F.col("hashes"))).drop("hashes")
    # Only texts with a repeated window need to find out where it lies: equal windows are neighbours when sorted.
    placed = windows.withColumn("placed", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(
        F.arrays_zip(F.col("windows").alias("h"), F.sequence(F.lit(0), F.size("windows") - 1).alias("i")))))
    both = F.zip_with(F.slice("placed", 1, F.size("placed") - 1), F.slice("placed", 2, F.size("placed") - 1), lambda a, b: F.when(
        a["h"] == b["h"], F.array(*[x["i"] + k for x in (a, b) for k in range(3)])).otherwise(F.array().cast("array<int>")))
    repeated = F.when(F.col("placed").isNull(), 0).otherwise(F.size(F.array_distinct(F.flatten(both))))
    return placed.withColumn("n_repeat_words", repeated.cast("long")).drop("windows", "placed")


def features() -> dict[str, Column]:
    """What conditions may test: shares, which do not grow with the text, and the number of words."""
    characters, words = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    return {
        "symbols": F.col("n_symbols") / characters, "upper": F.col("n_upper") / characters, "marks": F.col("n_marks") / characters,
        "digits": F.col("n_digits") / characters, "word_length": F.col("word_chars") / words,
        "repeats": F.col("n_repeat_words") / words, "dup_lines": F.col("n_dup_lines") / words, "words": F.col("n_words").cast("double"),
    }


def holds(conditions: list[Condition]) -> Column:
    """Whether all `conditions` hold."""
    known = features()
    return reduce(and_, [known[name] > at if above else known[name] <= at for name, above, at in conditions], F.lit(True))


def _grow(rows: DataFrame, cuts: dict[str, list[float]]) -> list[Condition]:
    """Add the condition that leaves the highest share of low-quality rows until none of the others is left.

    One aggregate counts, for every feature, the rows between neighbouring thresholds; all conditions follow from it.
    """
    rule: list[Condition] = []
    known = features()
    while len(rule) < MOST_CONDITIONS:
        spots = F.array(*[F.struct(F.lit(name).alias("name"), sum(((known[name] > at).cast("int") for at in found), F.lit(0)).alias("bin"))
                          for name, found in cuts.items() if found])
        counts = (rows.filter(holds(rule)).select("bad", F.explode(spots).alias("s")).groupBy("s.name", "s.bin")
                  .agg(F.count("*").alias("n"), F.sum("bad").alias("bad")).collect())
        total = sum(r["n"] for r in counts if r["name"] == counts[0]["name"]) if counts else 0
        bad = sum(r["bad"] for r in counts if r["name"] == counts[0]["name"]) if counts else 0
        if not bad or bad == total:
            break
        best = (bad / total, 0, None)
        for name, found in cuts.items():
            for k, at in enumerate(found):
                for above in (True, False):
                    inside = [r for r in counts if r["name"] == name and (r["bin"] > k) == above]
                    n, hits = sum(r["n"] for r in inside), sum(r["bad"] for r in inside)
                    if hits >= MIN_ROWS and (hits + 1) / (n + 2) > best[0] or hits > best[1] and (hits + 1) / (n + 2) == best[0]:
                        best = ((hits + 1) / (n + 2), hits, (name, above, at))
        if best[2] is None:
            break
        rule.append(best[2])
    return rule


def _prune(rule: list[Condition], grown: DataFrame, kept_back: DataFrame) -> list[Condition]:
    """The shortest beginning of `rule` that is as precise as the whole on other rows; empty if none is precise."""
    heads = [rule[: k + 1] for k in range(len(rule))]

    def precision(rows: DataFrame) -> list[tuple[int, float]]:
        sums = rows.agg(*[f for head in heads for f in (F.count_if(holds(head)), F.sum(F.when(holds(head), F.col("bad"))))]).first()
        return [(sums[2 * k], (sums[2 * k + 1] or 0) / max(sums[2 * k], 1)) for k in range(len(heads))]

    checked = [(n_grown, on_grown, on_other if n_other else on_grown) for (n_grown, on_grown), (n_other, on_other)
               in zip(precision(grown), precision(kept_back), strict=True)] if heads else []
    good = [(other, -len(head), head) for head, (n, own, other) in zip(heads, checked, strict=True) if n >= MIN_ROWS and min(own, other) >= PRECISION]
    return max(good, key=lambda x: x[:2])[2] if good else []


def learn_rules(labelled: DataFrame) -> list[list[Condition]]:
    """An ordered list of rules for low quality from `labelled`: text statistics and `bad` (0 or 1).

    Sequential covering: a rule is grown on two thirds of the rows and pruned on the others, then the rows that it
    covers are put aside and the next one is grown. Every count is an aggregate over all rows.
    """
    rows = durable(labelled.withColumn("_part", F.pmod(F.xxhash64("doc_id"), F.lit(3))))
    found = rows.agg(*[F.percentile_approx(c, QUANTILES, 10000).alias(name) for name, c in features().items()]).first()
    cuts = {name: sorted(set(found[name] or [])) for name in features()}
    rules: list[list[Condition]] = []
    while len(rules) < MOST_RULES and any(cuts.values()):
        grown, kept_back = rows.filter("_part > 0"), rows.filter("_part = 0")
        rule = _prune(_grow(grown, cuts), grown, kept_back)
        if not rule:
            break
        rules.append(rule)
        rows = rows.filter(~holds(rule))
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """The decision list as one conditional expression: false at the first rule that applies, else true."""
    chain = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        chain = chain.when(holds(rule), F.lit(False))
    return chain.otherwise(F.lit(True))


def apply_quality_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn rules from `labels` (doc_id, quality) and judge every text of `docs` (doc_id, text).

    Returns doc_id, the counts of text_statistics, base_failed (fewer than 50 words, or over half of them in repeated
    windows) and kept (neither that nor a learned rule applies). Null and empty texts fail. Repeated rows are judged
    each; without labels only the base rules apply. A fifth of the labels is left out, to measure the rules by.
    """
    stats = durable(text_statistics(docs))
    known = labels.filter(~held_out(F.col("doc_id")) & F.col("quality").isNotNull()).select("doc_id", (F.col("quality") == 0).cast("int").alias("bad"))
    rules = learn_rules(stats.join(known, "doc_id").filter("n_words >= 50"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return stats.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                        (~failed & verdict(rules)).alias("kept"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rules' verdict on every document."""
    return apply_quality_rules(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
