"""Mixing text sources to target weights.

Every source gets a budget of words.  A source whose budget exceeds its size is
repeated in whole epochs first; what remains is a weighted sample without
replacement after Efraimidis and Spirakis: each document draws an exponential
key, scaled by its quality weight, and the documents with the smallest keys
are taken until the budget is reached.  Everything is built from Spark's own
functions.

Sorting a whole source would put a large source into one task.  Keys are
therefore counted in ranges first, and only the range in which the budget runs
out is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.plans.storage import materialized

KEY_RANGES = 4096


def word_count(text: Column) -> Column:
    """The words of a text: runs of anything but space and the controls tab to carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def prose_weight(text: Column, size: Column) -> Column:
    """A quality weight from word length: 1 for the 3 to 12 characters per word of prose, less beyond."""
    per_word = F.length(text) / F.greatest(size, F.lit(1))
    return F.when(per_word.between(3, 12), 1.0).otherwise(0.25)


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), total_share: float = 1.5, most_epochs: int = 2
) -> DataFrame:
    """Target words per source from its size in words (columns source and source_size).

    Sources take the weights in turn, by code point and null last, and share
    ``total_share`` of all words.  No target exceeds ``most_epochs`` times its
    source; the excess is shared again by weight among the rest.  A source is
    full exactly when raising all targets in proportion to the weights up to
    the point where it fills needs no more than the total.
    """
    every = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    most = F.col("source_size") * float(most_epochs)
    table = (
        sizes.withColumn("weight", weight)
        .withColumn("most", most)
        .withColumn("level", F.col("most") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(every) * float(total_share))
    )
    upto = Window.orderBy("level").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rest = F.sum("weight").over(every) - F.sum("weight").over(upto)
    table = table.withColumn("full", F.sum("most").over(upto) + rest * F.col("level") <= F.col("total"))
    free = F.col("total") - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(every)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(every)
    shared = F.least(F.col("most"), free * F.col("weight") / open_weight)
    return table.select(
        "source", "source_size", F.when(F.col("full"), F.col("most")).otherwise(shared).alias("target")
    )


def _key(seed: int) -> Column:
    """An exponential draw divided by the document's weight; the same for the same id in every run."""
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", "size", F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(2**53))
    return -F.log(uniform) / F.greatest(F.coalesce("weight", F.lit(1.0)), F.lit(1e-6))


def sampling_plan(sized: DataFrame, seed: int, **targets) -> DataFrame:
    """Per source: its size, target, whole epochs, and the key up to which documents are taken once more."""
    keyed = sized.select("source", "size", _key(seed).alias("key"))
    keyed = keyed.withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * KEY_RANGES))
    ranges = keyed.groupBy("source", "range").agg(F.sum("size").alias("words"))
    ranges = materialized(ranges, "mix-ranges")
    plan = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), **targets)
    plan = plan.withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
    plan = plan.withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size"))

    in_order = Window.partitionBy("source").orderBy("range")
    before = F.sum("words").over(in_order) - F.col("words")
    edge = (
        ranges.withColumn("before", before)
        .join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .where((F.col("before") <= F.col("budget")) & (F.col("before") + F.col("words") > F.col("budget")))
        .select("of", F.col("range").alias("edge"), "before", "budget")
    )
    at_edge = keyed.join(edge, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("edge")))
    running = F.sum("size").over(Window.partitionBy("of").orderBy("key").rowsBetween(Window.unboundedPreceding, 0))
    taken = at_edge.withColumn("middle", F.col("before") + running - F.col("size") / 2)
    cuts = taken.groupBy("of").agg(
        F.first("edge").alias("edge"), F.max(F.when(F.col("middle") <= F.col("budget"), F.col("key"))).alias("cut")
    )
    # Where no document of the edge range fits, the ranges before it are taken whole.
    below = -F.log(1 - F.col("edge") / F.lit(float(KEY_RANGES)))
    cuts = cuts.select("of", F.coalesce("cut", F.when(F.col("edge") > 0, below).otherwise(-1.0)).alias("cut"))
    joined = plan.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left")
    return joined.select("source", "source_size", "target", "epochs", F.coalesce("cut", F.lit(-1.0)).alias("cut"))


def mix(sized: DataFrame, rows: DataFrame | None = None, seed: int = 17, **targets) -> DataFrame:
    """Decide how often the mix takes each document.

    ``sized`` has doc_id, source, size (words) and weight (quality; null counts
    as 1).  It is read several times, so it should be a written table.  ``rows``
    may hold the same documents with more columns; the result is then over these
    rows.  It adds
    source_size, target, copies (whole epochs plus one for documents in the
    sample) and taken (words the mix takes, repeats counted).  The keyword
    arguments are those of ``source_targets``.

    Null sources form one source, in the last place; empty documents take no
    words, and a source of nothing else is not taken; rows with equal ids and sizes share their draw; no rows give no rows.
    """
    # Written, the plan has a known size: with few sources Spark sends it to every task, and the documents stay where they are.
    plan = materialized(sampling_plan(sized, seed, **targets), "mix-plan").withColumnRenamed("source", "of_source")
    rows = sized if rows is None else rows
    chosen = rows.join(plan, F.col("source").eqNullSafe(F.col("of_source")))
    copies = F.col("epochs") + F.when(_key(seed) <= F.col("cut"), 1).otherwise(0)
    return chosen.withColumn("copies", copies.cast("int")).select(
        *rows.columns, "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def sized_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """The id, source, size and quality weight of each document, beside the whole document in the column ``row``."""
    text = docs[text_column].cast("string")
    rows = docs.select(
        docs[id_column].alias("doc_id"), docs[source_column].alias("source"), word_count(text).alias("size"), text.alias("text"), F.struct("*").alias("row")
    )
    return rows.select("doc_id", "source", "size", prose_weight(F.col("text"), F.col("size")).alias("weight"), "row")


def mixed_documents(docs: DataFrame, **targets) -> DataFrame:
    """The documents of the mix with all their columns, each as often as the mix takes it."""
    rows = sized_documents(docs)
    mixed = mix(materialized(rows.drop("row"), "mix-sizes"), rows, **targets)
    return mixed.select(F.explode(F.array_repeat(F.lit(1), F.col("copies"))), "row").select("row.*")
