"""Readable quality rules, learned from labelled text statistics.

The statistics and the learning are DataFrame operations only.  Sequential
covering finds one rule after another: it grows a conjunction of thresholds
that picks out poor texts, prunes it on rows it was not grown on, and goes
on with the rows that no rule covers yet.  The result is an ordered list that
Spark evaluates as one conditional expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.session import cut_lineage

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
# Texts with fewer words, or a larger share of repeated ones, fail whatever is learned.
LEAST_WORDS = 50
REPEATED_PERCENT = 50

# What rules may test, as expressions over the statistics.
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_lines": "cast(n_dup_lines as double)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "words": "cast(n_words as double)",
}
CUTS = 24
MOST_CONDITIONS = 3
MOST_RULES = 8
# A rule must be right on so large a share of the rows that it covers.
PRECISION = 0.95
# Rows that a rule must cover to be kept.
LEAST_COVERED = 5


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, but with its counts of words, characters and repetitions.

    n_words, word_chars (code points in words), n_symbols (characters of
    ``SYMBOLS``), n_dup_lines (lines with a word that equal an earlier line)
    and n_repeat_words (words in three-word windows that the text holds at
    least twice).  A null text has zeros.  Input columns of these names are
    replaced.
    """
    made = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in made and c != text]
    body = docs.select(*kept, F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_text"))
    split = body.select(*kept, "_text", F.filter(F.split("_text", f"[{WHITE_SPACE}]+"), lambda w: w != "").alias("_words"),
                        F.filter(F.split("_text", "\n"), lambda x: F.trim(x, F.lit(WHITE_SPACE)) != "").alias("_lines"))
    count = F.size("_words")
    word = lambda i: F.get("_words", i)
    windows = F.when(count >= 3, F.transform(F.sequence(F.lit(0), count - 3),
                                             lambda i: F.xxhash64(word(i), word(i + 1), word(i + 2)))).otherwise(F.array())
    hashed = split.select(
        *kept, count.cast("bigint").alias("n_words"),
        F.length(F.translate("_text", WHITE_SPACE, "")).cast("bigint").alias("word_chars"),
        (F.length("_text") - F.length(F.translate("_text", SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        windows.alias("_windows"))
    # Equal windows lie side by side once sorted; only texts that repeat one are sorted at all.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    ordered = hashed.withColumn("_sorted", F.when(repeats, F.sort_array(
        F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda a, k: a["h"] == F.get("_sorted", k)["h"]
    found = ordered.withColumn("_at", F.when(F.col("_sorted").isNotNull(), F.sort_array(F.transform(
        F.filter("_sorted", lambda a, k: F.coalesce(same(a, k - 1), F.lit(False)) | F.coalesce(same(a, k + 1), F.lit(False))),
        lambda a: a["i"]))))
    # Each window adds the words that reach beyond the window before it.
    new_words = F.transform("_at", lambda i, k: F.when(k == 0, 3).otherwise(F.least(F.lit(3), i - F.get("_at", k - 1))))
    total = F.aggregate(new_words, F.lit(0).cast("bigint"), lambda a, x: a + x)
    return found.select(*kept, *made[:4], F.coalesce(total, F.lit(0)).cast("bigint").alias("n_repeat_words"))


def base_failed() -> Column:
    """Whether a text's statistics break the fixed limits."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))


@dataclass
class Rule:
    """A conjunction of (feature, sign, threshold)."""

    conditions: list[tuple[str, str, float]] = field(default_factory=list)

    def column(self) -> Column:
        return F.expr(str(self))

    def __str__(self) -> str:
        return " AND ".join(f"({FEATURES[f]} {sign} {limit!r}D)" for f, sign, limit in self.conditions) or "true"


@dataclass
class DecisionList:
    """Rules that reject texts, in order; a text that none covers is kept."""

    rules: list[Rule] = field(default_factory=list)

    def keeps(self) -> Column:
        verdict = F.lit(True)
        for rule in reversed(self.rules):
            verdict = F.when(rule.column(), F.lit(False)).otherwise(verdict)
        return verdict


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]]) -> tuple[tuple[str, str, float] | None, int]:
    """The threshold with the largest information gain, and how many good rows it still covers.

    One histogram covers all features: its sums from either end count the
    poor and good rows that every threshold would pick.
    """
    buckets = [F.struct(F.lit(f).alias("feature"), sum((F.expr(FEATURES[f]) >= F.lit(c)).cast("int") for c in limits).alias("bucket"))
               for f, limits in cuts.items() if limits]
    if not buckets:
        return None, 0
    counted = rows.select("_poor", F.explode(F.array(*buckets)).alias("b")).groupBy("b.feature", "b.bucket").agg(
        F.count_if("_poor").alias("poor"), F.count_if(~F.col("_poor")).alias("good")).collect()
    found = {(r["feature"], r["bucket"]): (r["poor"], r["good"]) for r in counted}
    best, gain, left = None, 0.0, 0
    for f, limits in cuts.items():
        column = [found.get((f, b), (0, 0)) for b in range(len(limits) + 1)]
        poor, good = (sum(c[k] for c in column) for k in (0, 1))
        for j, limit in enumerate(limits, 1):
            for sign, part in ((">=", column[j:]), ("<", column[:j])):
                p, n = (sum(c[k] for c in part) for k in (0, 1))
                if p and poor:
                    now = p * (math.log2(p / (p + n)) - math.log2(poor / (poor + good)))
                    if now > gain + 1e-9:
                        best, gain, left = (f, sign, limit), now, n
    return best, left


def _prune(rule: Rule, rows: DataFrame) -> tuple[Rule, int, int]:
    """The beginning of ``rule`` that is most precise on ``rows``, with the poor and good rows it covers there."""
    starts = [Rule(rule.conditions[:k + 1]) for k in range(len(rule.conditions))]
    counts = rows.agg(*[F.count_if(r.column() & (F.col("_poor") == poor)).alias(f"{int(poor)}_{k}")
                        for k, r in enumerate(starts) for poor in (True, False)]).first()
    scored = [(r, counts[f"1_{k}"], counts[f"0_{k}"]) for k, r in enumerate(starts)]
    return max(scored, key=lambda s: ((s[1] + 1) / (s[1] + s[2] + 2), s[1]))


def learn_rules(labelled: DataFrame, key: str = "doc_id", label: str = "quality") -> DecisionList:
    """Learn rules that pick out rows labelled 0 from ``text_statistics`` with labels.

    Two thirds of the rows, by a hash of the key, grow rules; the others
    prune them and decide whether they are precise enough.  Rows without a
    label don't count.  Without poor rows there are no rules, and every text
    is kept.
    """
    rows = cut_lineage(labelled.where(F.col(label).isin(0, 1)).withColumn("_poor", F.col(label) == 0).withColumn(
        "_grows", F.pmod(F.xxhash64(F.lit("grow"), key), F.lit(3)) != 0))
    shares = [(k + 0.5) / CUTS for k in range(CUTS)]
    found = DecisionList()
    while len(found.rules) < MOST_RULES:
        growing = rows.where("_grows")
        # Thresholds follow the poor rows that are left.
        limits = growing.where("_poor").agg(*[F.percentile_approx(F.expr(e), shares).alias(f)
                                              for f, e in FEATURES.items()]).first()
        cuts = {f: sorted(set(limits[f] or [])) for f in FEATURES}
        rule, covered = Rule(), growing
        while len(rule.conditions) < MOST_CONDITIONS:
            condition, good = _best_condition(covered, cuts)
            if condition is None:
                break
            rule = Rule([*rule.conditions, condition])
            covered = covered.where(Rule([condition]).column())
            if not good:
                break
        if not rule.conditions:
            break
        rule, poor, good = _prune(rule, rows.where(~F.col("_grows")))
        if poor < LEAST_COVERED or poor < PRECISION * (poor + good):
            break
        found.rules.append(rule)
        rows = rows.where(~rule.column())
    return found


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of all documents and whether the fixed limits and the learned rules keep them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    statistics = cut_lineage(text_statistics(docs).withColumn("base_failed", base_failed()))
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rules = learn_rules(statistics.where(~F.col("base_failed")).join(labels, "doc_id"))
    return statistics.withColumn("kept", ~F.col("base_failed") & rules.keeps())
