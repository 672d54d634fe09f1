"""Lines that repeat across a corpus, exactly or with a few characters changed.

A segment-partition edit join. A line is split into one segment more than the
edits allowed, so a line within that distance contains one of the segments
unchanged, near its old place. Lines look each other up by such segments,
together with length and segment number; letter counts rule out most of what
they find, and an edit distance limited to a band decides. Everything runs on Spark's own functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.components import connected_components
from panelkit.llm.scratch import Scratch

#: Characters whose counts rule out most lines that share a segment but differ elsewhere.
COUNTED = "abcdefghijklmnopqrstuvwxyz ,.AST"
LOW_BITS = (1 << len(COUNTED)) - 1
#: Characters of a line for every further edit allowed.
PER_EDIT = 50


def segment(length: Column, number: Column, parts: Column) -> tuple[Column, Column]:
    """Start (from 0) and size of one of ``parts`` nearly equal segments; longer ones come last."""
    size, short = F.floor(length / parts), parts - length % parts
    return number * size + F.greatest(F.lit(0), number - short), size + (number >= short).cast("int")


def places(max_edits: int) -> list[tuple[int, int, int, bool]]:
    """Where a line looks for segments of others that are as long or up to ``max_edits`` shorter.

    How much shorter, the segment's number, how many characters further on it
    is read, and whether it is one of the line's own segments, under which
    others find it. A segment can only have moved by edits before it, and must
    leave enough edits for the rest, which rules out most places.
    """
    found = []
    for less in range(max_edits + 1):
        for i in range(max_edits + 1):
            low, high = max(-i, less - (max_edits - i)), min(i, less + (max_edits - i))
            found += [(less, i, shift, not less and not shift) for shift in range(low, high + 1)]
    return found


def letter_counts(line: Column) -> Column:
    """How often each of 32 characters occurs, modulo 4: all low bits in the lower half, all high bits in the upper."""
    bits = []
    for i, x in enumerate(COUNTED):
        n = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(x), F.lit("")))
        bits += [F.shiftleft(n.bitwiseAND(F.lit(1)).cast("long"), i),
                 F.shiftleft(n.bitwiseAND(F.lit(2)).cast("long"), i + len(COUNTED) - 1)]
    return reduce(Column.bitwiseOR, bits)


def within_reach(x: Column, y: Column, max_edits: int) -> Column:
    """Whether lines with these letter counts can be that close: an edit changes two counts by one at most."""
    differ = x.bitwiseXOR(y)
    odd = differ.bitwiseAND(F.lit(LOW_BITS))
    by_two = F.shiftrightunsigned(differ, len(COUNTED)).bitwiseAND(F.bitwise_not(odd))
    return F.bit_count(odd) + 2 * F.bit_count(by_two) <= 2 * max_edits


def lines_of(docs: DataFrame) -> DataFrame:
    """Every line with a character other than white space: doc_id, line_no, line (trimmed) and its hash."""
    cut = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return cut.withColumn("line", F.btrim("line", F.lit(" \t\r\f\x0b"))).where("line != ''") \
        .withColumn("key", F.xxhash64("line"))


def allowed_edits(size: Column, max_edits: int) -> Column:
    """Characters that may differ from a line of this length: one, and one more for every ``PER_EDIT`` characters."""
    return F.least(F.lit(max_edits), F.floor(size / PER_EDIT) + 1)


def segment_rows(classes: DataFrame, max_edits: int, only_own: bool = False) -> DataFrame:
    """Hash of every segment that a line has or looks for: key, n, own and segment.

    With ``only_own``, those for other places are not made at all.
    """
    at = [F.struct(*[F.lit(v).alias(k) for k, v in zip(("edits", "less", "number", "shift", "own"), (edits, *place))])
          for edits in range(min(1, max_edits), max_edits + 1) for place in places(edits) if place[-1] or not only_own]
    # In UTF-32 all characters have the same size, so a segment is found without reading the line up to it.
    coded = classes.select("key", "n", "size", F.encode("line", "UTF-32").alias("coded"))
    # A line just long enough for another edit also looks for shorter ones that allow one less.
    spread = coded.select("*", F.inline(F.array(*at))).withColumn("length", F.col("size") - F.col("less")) \
        .where(allowed_edits(F.col("length"), max_edits) == F.col("edits"))
    start, size = segment(F.col("length"), F.col("number"), F.col("edits") + 1)
    text = F.substring("coded", (4 * (start + F.col("shift")) + 1).cast("int"), (4 * size).cast("int"))
    return spread.select("key", "n", "own", F.xxhash64("number", "length", text).alias("segment"))


def near_lines(classes: DataFrame, max_edits: int, scratch: Scratch) -> DataFrame:
    """Connect lines as close as the length of the shorter one allows: ``node`` and ``component``.

    First every line meets only the most frequent of the lines with its segment.
    That joins large groups of near copies, and only lines of a segment that
    are still in different components then meet one another.
    """
    leads = segment_rows(classes, max_edits, only_own=True).groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_own"), F.max(F.struct("n", "key")).alias("lead"))
    met = scratch.store(segment_rows(classes, max_edits).drop("n").join(leads, "segment")
                        .where((F.col("n_own") > 1) | (F.col("key") != F.col("lead.key")))
                        .select("segment", "key", "own", "n_own", F.col("lead.key").alias("lead")))
    # Most lines meet no other, so only the rest are looked at more closely.
    some = met.select("key").union(met.select("lead")).distinct()
    text = scratch.store(classes.join(some, "key", "left_semi").select("key", "line", letter_counts(F.col("line")).alias("letters")))

    def lettered(rows: DataFrame, key: str, letters: str) -> DataFrame:
        return rows.join(text.select(F.col("key").alias(key), F.col("letters").alias(letters)), key)

    def close(pairs: DataFrame) -> DataFrame:
        """Those of these pairs ``a``, ``b`` whose lines are close."""
        both = pairs.join(text.select(F.col("key").alias("a"), F.col("line").alias("x")), "a") \
            .join(text.select(F.col("key").alias("b"), F.col("line").alias("y")), "b")
        allowed = allowed_edits(F.least(F.length("x"), F.length("y")), max_edits)
        return both.where(F.levenshtein("x", "y", max_edits).between(0, allowed)).select("a", "b")

    reachable = within_reach(F.col("x"), F.col("y"), max_edits)
    pair = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    to_lead = met.where("key != lead").select(F.least("key", "lead").alias("a"), F.greatest("key", "lead").alias("b")).distinct()
    joined = connected_components(close(lettered(lettered(to_lead, "a", "x"), "b", "y").where(reachable).select("a", "b")), scratch)
    several = lettered(met.where("n_own > 1"), "key", "letters").join(joined.withColumnRenamed("node", "key"), "key", "left") \
        .withColumn("component", F.coalesce("component", "key"))
    side = lambda key, letters, component: [F.col("key").alias(key), F.col("letters").alias(letters), F.col("component").alias(component)]
    apart = several.where("own").select("segment", *side("a", "x", "of_a")).join(
        several.select("segment", *side("b", "y", "of_b")), "segment").where("of_a != of_b").where(reachable)
    links = joined.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(close(apart.select(*pair).distinct()))
    return connected_components(links, scratch)


def drop_repeated_lines(docs: DataFrame, scratch: Scratch, max_edits: int = 2, least_chars: int = 20,
                        most_copies: int = 6, carry: tuple[str, ...] = ()) -> DataFrame:
    """Take lines out of documents that repeat elsewhere, and keep the first of each.

    Lines of ``least_chars`` characters or more count as the same when few
    characters differ, directly or through lines in between: one in lines under
    50 characters, and one more for every 50 characters, up to ``max_edits``.
    They are removed from all places but the first, by doc_id and line number,
    whatever their share of a document. Shorter lines must be equal, and as
    they also repeat by chance, go only if there are more than ``most_copies``.
    White space around a line doesn't count.
    One left without lines has an empty text.

    Returns doc_id, ``text`` without the removed lines, ``n_lines`` (those with
    a character other than white space) and ``n_removed``, one row per row of
    ``docs``, and before them the columns of ``docs`` named in ``carry``. A NULL
    text stays NULL and has no lines. Of repeated rows, each counts its lines,
    and all are cut alike. doc_id must not be NULL.
    """
    docs = docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *carry).alias("carried"))
    lines = lines_of(docs)
    place = F.struct("doc_id", "line_no")
    classes = scratch.store(lines.groupBy("key").agg(
        F.min(place).alias("first"), F.count(F.lit(1)).alias("n"), F.first("line").alias("line"))
        .withColumn("size", F.length("line")))
    joined = near_lines(classes.where(F.col("size") >= least_chars), max_edits, scratch)
    placed = classes.select("key", "first", "n", "size").join(joined.withColumnRenamed("node", "key"), "key", "left") \
        .withColumn("component", F.coalesce("component", "key"))
    frequent = placed.groupBy("component").agg(F.min("first").alias("stays"), F.sum("n").alias("n"), F.max("size").alias("size")) \
        .where(F.col("n") > F.when(F.col("size") >= least_chars, 1).otherwise(most_copies)).drop("n", "size")
    frequent = scratch.store(placed.join(frequent, "component").select("key", "stays"))

    repeated = lines_of(docs).select("doc_id", "line_no", "key").join(frequent, "key") \
        .where(F.struct("doc_id", "line_no") != F.col("stays"))
    per = repeated.groupBy("doc_id").agg(F.collect_set("line_no").alias("repeated"))
    cut = docs.join(per, "doc_id", "left").select(
        "carried", "doc_id", "text", F.split(F.coalesce("text", F.lit("")), "\n").alias("lines"), "repeated")
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "repeated")
    cut = cut.withColumn("rest", F.transform(stay, lambda i: F.get("lines", i)))
    filled = lambda c: F.size(F.filter(c, lambda x: x.rlike(r"[^ \t\r\f\x0B]")))
    return cut.select(
        *[F.col(f"carried.`{c}`") for c in carry], "doc_id",
        F.when(F.col("rest").isNull(), F.col("text")).when(filled("rest") == 0, "")
        .otherwise(F.array_join("rest", "\n")).alias("text"),
        filled("lines").alias("n_lines"),
        F.coalesce(F.size("lines") - F.size("rest"), F.lit(0)).alias("n_removed"))
