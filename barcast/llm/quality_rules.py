"""Quality rules whose thresholds come with a guarantee on wrongly rejected documents.

Every text gets a few statistics. Some fixed limits reject outright; the other rules
reject where a ratio lies above a cutoff that is chosen for each stratum (language) from
labelled documents. A cutoff is usable if an exact binomial test shows that the share of
good documents above it is below ``max_false_rejection``. Rules and strata are corrected
for by dividing the error level among them; within one, cutoffs are tested from the
loosest inward and the first that fails ends the search, which needs no correction.

Everything is an expression over columns: texts are read once and only the statistics
are kept, and cutoffs come from counts per stratum, rule and bin.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barcast.functions.joins import sized_broadcast
from barcast.llm.staging import checkpointed

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Ratios that the risk-controlled rules look at, each cut into BINS steps up to its largest useful value.
BINS = 100
RATIOS: dict[str, tuple[Callable[[], Column], float]] = {
    "symbols_per_word": (lambda: F.col("n_symbols") / F.col("n_words"), 1.0),
    "repeated_words": (lambda: F.col("n_repeat_words") / F.col("n_words"), 1.0),
    "repeated_lines": (lambda: F.col("n_dup_lines") / F.col("n_words"), 0.2),
    "word_length": (lambda: F.col("word_chars") / F.col("n_words"), 25.0),
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda total, n: total + n)


def _repeated_words(words: Column) -> Column:
    """Number of words inside windows of ``REPEAT_WINDOW`` words that occur twice or more."""

    def covered(places: Column) -> Column:
        """Words from each place to the next, a window's length at most."""
        width = F.lit(REPEAT_WINDOW)
        return _total(F.transform(places, lambda p, i: F.least(width, F.coalesce(F.get(places, i + 1) - p, width))))

    def repeated(windows: Column) -> Column:
        """Places of windows that stand beside an equal one when all are sorted."""
        return F.sort_array(
            F.transform(
                F.filter(
                    windows,
                    lambda w, i: (F.get(windows, i + 1)["hash"] == w["hash"])
                    | (F.get(windows, i - 1)["hash"] == w["hash"]),
                ),
                lambda w: w["place"],
            )
        )

    def counted(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place")))
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes),
            _let(F.sort_array(placed), lambda w: _let(repeated(w), covered)),
        ).otherwise(0)

    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, REPEAT_WINDOW)))
    return F.when(F.size(words) > REPEAT_WINDOW, _let(hashes, counted)).otherwise(0)


def text_statistics(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """Columns ``keep`` of every row with the statistics of its text; a null text is empty.

    ``n_words`` (between white space), ``word_chars`` in them, ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and ``n_repeat_words``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.array_remove(F.split(text, SPACES), "")
    by_words = _let(
        words,
        lambda w: F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
            _repeated_words(w).cast("bigint").alias("n_repeat_words"),
        ),
    )
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    repeats = _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    kept = [F.col(c) for c in keep]
    return docs.select(
        *kept,
        by_words.alias("by_words"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        repeats.cast("bigint").alias("n_dup_lines"),
    ).select(*keep, "by_words.n_words", "by_words.word_chars", "n_symbols", "n_dup_lines", "by_words.n_repeat_words")


def base_failed() -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """Chance of at most ``k`` successes in ``n`` trials of chance ``p``, exactly summed.

    Counts above the mean are given 1: no test at a small level passes there.
    """
    odds = F.log(F.lit(p / (1 - p)))
    first = n * F.log(F.lit(1 - p))
    total = F.aggregate(
        F.sequence(F.lit(1), k),
        F.struct(first.alias("term"), F.exp(first).alias("total")),
        lambda a, i: _let(
            a["term"] + F.log((n - i + 1) / i) + odds,
            lambda t: F.struct(t.alias("term"), (a["total"] + F.exp(t)).alias("total")),
        ),
        lambda a: a["total"],
    )
    return F.when(k > n * p, 1.0).when(k == 0, F.exp(first)).otherwise(total)


def _bins() -> Column:
    """Rule name and bin of each ratio of a row."""
    return F.array(
        *[
            F.struct(
                F.lit(name).alias("rule"),
                F.least(F.floor(ratio() / F.lit(top) * BINS), F.lit(BINS - 1)).cast("int").alias("bin"),
            )
            for name, (ratio, top) in RATIOS.items()
        ]
    )


def controlled_cutoffs(labelled: DataFrame, max_false_rejection: float = 0.05, error_level: float = 0.05) -> DataFrame:
    """``stratum``, ``rule`` and ``cutoff``: documents in a bin above the cutoff are rejected.

    ``labelled`` has ``stratum``, the statistics and ``good``. With a chance of at least
    1 - ``error_level``, no stratum loses more than the share ``max_false_rejection`` of its
    good documents. Among usable cutoffs the one that rejects most bad over good documents is
    taken, the loosest of equals. A stratum with too few labels for any gets no cutoff.
    """
    strata = labelled.select("stratum").distinct().count()
    level = error_level / max(1, strata * len(RATIOS))
    counts = (
        labelled.where("good is not null and n_words > 0")
        .select("stratum", "good", F.explode(_bins()).alias("at"))
        .groupBy("stratum", "at.rule", "at.bin")
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    )
    each = Window.partitionBy("stratum", "rule")
    # Rejected above a cutoff are the bins after it; only bins with documents can be cutoffs.
    above = each.orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, -1)
    inward = each.orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, 0)
    tested = counts.select(
        "stratum",
        "rule",
        F.col("bin").alias("cutoff"),
        F.sum("good").over(each).alias("n"),
        F.coalesce(F.sum("good").over(above), F.lit(0)).alias("good"),
        F.coalesce(F.sum("bad").over(above), F.lit(0)).alias("bad"),
    )
    passed = binomial_tail(F.col("good"), F.col("n"), max_false_rejection / len(RATIOS)) <= level
    usable = (
        tested.withColumn("passed", passed)
        .withColumn("usable", F.min("passed").over(Window.partitionBy("stratum", "rule").orderBy(F.desc("cutoff"))))
        .where("usable and bad > good")
    )
    best = F.max_by("cutoff", F.struct(F.col("bad") - F.col("good"), F.col("cutoff")))
    return usable.groupBy("stratum", "rule").agg(best.alias("cutoff"))


def apply_rules(
    docs: DataFrame,
    labels: DataFrame,
    keep: tuple[str, ...] = ("doc_id",),
    text_col: str = "text",
    stratum_col: str = "lang",
    max_false_rejection: float = 0.05,
    error_level: float = 0.05,
) -> DataFrame:
    """Columns ``keep`` (``doc_id`` among them) of every row, its statistics, ``base_failed`` and ``kept``.

    ``labels`` has ``doc_id`` and ``quality`` (1: good). ``failed_rules`` lists the
    risk-controlled rules that reject the row. A null stratum is one of its own; null and
    empty texts fail the base rules; repeated rows are judged each.
    """
    stratum = F.coalesce(F.col(stratum_col).cast("string"), F.lit("")).alias("stratum")
    picked = docs.select(*keep, stratum, F.col(text_col).alias("text"))
    stats = checkpointed(text_statistics(picked, (*keep, "stratum")))
    good = labels.where("quality is not null").select("doc_id", (F.col("quality") == 1).alias("good"))
    cutoffs = controlled_cutoffs(stats.join(good, "doc_id"), max_false_rejection, error_level)
    of_stratum = cutoffs.groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")
    )
    failed = F.transform(
        F.filter(_bins(), lambda x: F.coalesce(x["bin"] > F.element_at(F.col("cutoffs"), x["rule"]), F.lit(False))),
        lambda x: x["rule"],
    )
    judged = stats.join(sized_broadcast(checkpointed(of_stratum)), "stratum", "left")
    # Without words there are no ratios, and the base rules reject anyway.
    failed = F.when(F.col("n_words") > 0, failed).otherwise(F.array().cast("array<string>"))
    judged = judged.withColumn("base_failed", base_failed()).withColumn("failed_rules", failed)
    kept = ~F.col("base_failed") & (F.size("failed_rules") == 0)
    return judged.withColumn("kept", kept).drop("stratum", "cutoffs")
