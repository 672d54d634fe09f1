"""Quality rules whose cut-offs follow from the documents themselves.

Every document is measured once. Mergeable quantile sketches hold how each
measure is spread per language and source; a document is dropped when a
measure lies far outside the middle half of its own language and source.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.scratch import Scratch
from panelkit.llm.text import words

#: Words in a window whose repetition within a text counts.
WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """Keep a document while ``measure`` stays near the middle half of its group.

    The bounds lie ``reach`` times the width of the middle half beyond it;
    that width counts as ``least_width`` at least, so that a group in which
    nearly all documents agree doesn't drop small deviations.
    """

    measure: str
    least_width: float
    reach: float = 3.0


RULES = (Rule("symbols_per_word", 0.1), Rule("letters_per_char", 0.05),
         Rule("chars_per_word", 1.0), Rule("duplicate_line_share", 0.2))


def repeat_positions(windows: Column) -> Column:
    """Positions of the values that occur twice or more, in order; ``windows`` is sorted pairs."""
    same = lambda a, b: F.coalesce(a["hash"] == b["hash"], F.lit(False))
    found = F.filter(windows, lambda x, i: same(F.get(windows, i - 1), x) | same(F.get(windows, i + 1), x))
    return F.array_sort(F.transform(found, lambda x: x["at"]))


def covered_words(positions: Column) -> Column:
    """Words that lie in a window starting at one of the sorted ``positions``."""
    return F.aggregate(
        positions, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, p: F.struct((a["n"] + p + WINDOW - F.greatest(a["end"], p)).alias("n"),
                              (p + WINDOW).alias("end")),
        lambda a: a["n"])


def measure(docs: DataFrame) -> DataFrame:
    """Counts of every whole text, beside doc_id, lang and source.

    word_chars: characters in words; n_symbols: characters of ``#*$%&|<>``;
    n_letters: letters; n_lines: lines with a word; n_dup_lines: those equal
    to an earlier line; n_repeat_words: words in windows of five words that
    occur twice or more in the text. All are 0 for a NULL or empty text.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    step = docs.select(
        "doc_id", "lang", "source", words(F.col("text")).alias("words"), lines.alias("lines"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).alias("n_symbols"),
        (F.length(text) - F.length(F.regexp_replace(text, r"\p{L}+", ""))).alias("n_letters"))
    n_windows = F.size("words") - (WINDOW - 1)
    step = step.select(
        "doc_id", "lang", "source", "n_symbols", "n_letters",
        F.size("words").alias("n_words"), F.length(F.array_join("words", "")).alias("word_chars"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.when(n_windows > 1, F.transform(
            F.sequence(F.lit(0), n_windows - 1),
            lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]))).alias("windows"))
    # Sorting by value brings repeated windows together; most texts have none.
    step = step.withColumn("windows", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
    step = step.withColumn("positions", repeat_positions(F.col("windows"))).drop("windows")
    repeated = F.coalesce(covered_words(F.col("positions")), F.lit(0))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_letters", "n_lines"]
    return step.select("doc_id", "lang", "source", *[F.col(c).cast("long").alias(c) for c in counts],
                       repeated.cast("long").alias("n_repeat_words"))


def with_ratios(measured: DataFrame) -> DataFrame:
    """Add the measures that the rules look at, and whether the fixed base rules fail."""
    per = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    return measured.withColumns({
        "symbols_per_word": per("n_symbols", "n_words"),
        "letters_per_char": per("n_letters", "word_chars"),
        "chars_per_word": per("word_chars", "n_words"),
        "duplicate_line_share": per("n_dup_lines", "n_lines"),
        "base_failed": (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))})


def thresholds(rated: DataFrame, rules: tuple[Rule, ...] = RULES, sketch_size: int = 1024) -> DataFrame:
    """Lower and upper bound of every rule per language and source.

    One quantile sketch per language, source and measure covers all documents
    that pass the base rules. A source of any size is judged by its own usual
    text, so what it keeps doesn't change when more of the same arrives.
    """
    spread = rated.where(~F.col("base_failed")).groupBy("lang", "source").agg(
        *[F.kll_sketch_agg_double(r.measure, F.lit(sketch_size)).alias(r.measure) for r in rules])
    out = ["lang", "source"]
    for r in rules:
        low, high = (F.kll_sketch_get_quantile_double(r.measure, F.lit(q)) for q in (0.25, 0.75))
        width = r.reach * F.greatest(high - low, F.lit(r.least_width))
        out += [(low - width).alias(f"low_{r.measure}"), (high + width).alias(f"high_{r.measure}")]
    return spread.select(*out)


def apply_rules(docs: DataFrame, scratch: Scratch, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measure every document and decide whether to keep it.

    Returns doc_id, the counts of ``measure``, ``base_failed`` (fewer than ten
    words, or over a fifth of them in repeated windows) and ``kept``: passes
    the base rules and lies within the bounds of its language and source.
    NULL languages and sources form groups of their own; repeated rows are
    judged alike; an empty table gives an empty result.
    """
    rated = with_ratios(scratch.store(measure(docs)))
    limits = thresholds(rated, rules).withColumnsRenamed({"lang": "l", "source": "s"})
    joined = rated.join(limits, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")), "left")
    inside = F.lit(True)
    for r in rules:
        inside &= F.col(r.measure).between(F.col(f"low_{r.measure}"), F.col(f"high_{r.measure}"))
    return joined.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", (~F.col("base_failed") & F.coalesce(inside, F.lit(True))).alias("kept"))
