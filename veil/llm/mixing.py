"""Mixing the sources of a corpus to target weights: how much of each document the mix takes.

Every source gets a budget of words. As far as a budget covers its source completely, every document is taken that many
times. What is left of it goes to documents drawn without replacement with chances in proportion to their quality
(Efraimidis and Spirakis, 2006): each document gets an exponential key divided by its quality, and the documents with the
smallest keys are taken until their words fill the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veil.sources.store import new_run_dir, write_and_reread

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
#: Ranges of keys within a source. Only the documents of one range are sorted, so no task sorts a whole source.
RANGES = 1 << 14


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """The budget of each source: (source, source_size, target).

    `sizes` has a row per document with `source` and `size`. Sources in code point order, NULL last, weigh `weights`,
    repeating. By weight they share the size of the whole corpus, but no budget passes `most_repeats` times its source's
    size. What is above goes to the others by weight. The windows run over one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    weighed = sources.withColumn("weight", weight).withColumn("most", F.lit(float(most_repeats)) * F.col("source_size"))

    # In the order in which growing shares reach their limits, a source is at its limit if its share of what the sources
    # before it left is above it. From the first source below its limit on, the share of a weight stays the same.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    shared = weighed.withColumn("share", left / F.sum("weight").over(rest))
    below = F.when(F.col("share") * F.col("weight") <= F.col("most"), F.col("share"))
    shared = shared.withColumn("share", F.first(below, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    target = F.least(F.coalesce(F.col("share") * F.col("weight"), F.col("most")), F.col("most"))
    return shared.select("source", "source_size", target.alias("target"))


def exponential_key(doc_id: Column, quality: Column, seed: int) -> Column:
    """An exponentially distributed number that depends on the document's id and the seed only, divided by its quality."""
    uniform = (F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.ln(uniform) / quality


def mix_sources(
    docs: DataFrame,
    quality: Column | None = None,
    weights: tuple[int, ...] = SOURCE_WEIGHTS,
    most_repeats: int = MOST_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """How many words the mix takes of every row of `docs`, which has doc_id, text and source.

    Returns doc_id, source, size (words of the text; NULL: 0), source_size, target (its source's budget in words), epochs
    (how often the whole document is taken) and taken (words taken, repeats counted). The document at the edge of a budget
    gives only as many words as are missing, so a source's taken words differ from its target by less than one. `quality`
    is a positive number per row; NULL and numbers below a thousandth count as a thousandth. Without it, all are equal.

    The result depends on the rows and the seed only, not on their order or partitions. Repeated rows each count, with equal
    keys. A NULL source is a source of its own; so is an empty one. An empty table gives no rows; further columns are left
    out.
    """
    folder = new_run_dir(docs.sparkSession, "mixing")
    quality = F.greatest(F.coalesce(quality if quality is not None else F.lit(1.0), F.lit(0.0)), F.lit(0.001))
    key = exponential_key(F.col("doc_id"), quality, seed)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = write_and_reread(docs.select("doc_id", "source", size.alias("size"), key.alias("key")), f"{folder}/sized")
    # 1 - exp(-key) grows with the key and lies between 0 and 1.
    key_range = F.least(F.floor((1 - F.exp(-F.col("key"))) * RANGES), F.lit(RANGES - 1)).cast("int")
    sized = sized.withColumn("key_range", key_range)

    targets = source_targets(sized, weights, most_repeats)
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("long")
    targets = targets.withColumn("epochs", epochs).withColumn(
        "budget", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")
    )
    targets = write_and_reread(targets, f"{folder}/targets")

    # The range in which the running sum of sizes reaches the budget, and what is left of the budget for it.
    ranges = sized.groupBy("source", "key_range").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("key_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("earlier", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    same_source = F.col("s.source").eqNullSafe(F.col("t.source"))
    edge = (
        ranges.alias("s")
        .join(targets.alias("t"), same_source)
        .filter("earlier <= budget AND budget < earlier + words")
        .select("t.source", F.col("key_range").alias("edge"), (F.col("budget") - F.col("earlier")).alias("missing"))
    )
    plan = targets.alias("t").join(edge.alias("s"), same_source, "left").select("t.*", "edge", "missing")
    plan = write_and_reread(plan, f"{folder}/plan")

    placed = sized.alias("s").join(plan.alias("t"), same_source).drop(F.col("t.source"))
    at_edge = F.col("key_range") == F.col("edge")
    by_key = Window.partitionBy("source").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    drawn = F.greatest(F.least("size", F.col("missing") - F.coalesce(F.sum("size").over(by_key), F.lit(0))), F.lit(0))
    whole = F.when(F.col("key_range") < F.col("edge"), F.col("size")).otherwise(F.lit(0))
    columns = ["doc_id", "source", "size", "source_size", "target", "epochs"]
    return (
        placed.filter(~F.coalesce(at_edge, F.lit(False)))
        .withColumn("drawn", whole)
        .unionByName(placed.filter(at_edge).withColumn("drawn", drawn))
        .select(*columns, (F.col("epochs") * F.col("size") + F.col("drawn")).cast("long").alias("taken"))
    )


def letter_share(text: Column) -> Column:
    """Share of a text's characters that are neither digits nor the signs of markup, tables and code: a plain measure of
    how much of it is prose."""
    signs = "0123456789|<>{}[]()=_/\\#*~^+$%&@;:\"'`"
    return F.try_divide(F.length(F.translate(text, signs, "")), F.length(text))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of the whole documents table. Prose is drawn more often than text full of digits and signs."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return mix_sources(docs, quality=F.pow(letter_share(F.col("text")), 4))
