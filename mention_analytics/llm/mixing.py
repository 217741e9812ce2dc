"""Mix sources to target weights with a low-discrepancy schedule.

A mix is a sequence of slots of equal token counts.  Slot t takes its source
from the point frac(t * golden ratio) on the cumulative target weights, so any
stretch of the mix holds each source close to its share.  Each source's
documents are shuffled and laid end to end, cut into blocks of one slot's
tokens, and the k-th slot of a source takes its k-th block, starting over
after the last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mention_analytics.llm.order import bucket_bits, hash_bucket, running_start
from mention_analytics.settings import materialize

# The fractional part of the golden ratio.
GOLDEN = 0.6180339887498949
# Cells that cut the unit interval for joining points with the sources' ranges.
CELLS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_passes: float) -> DataFrame:
    """Targets per source from (source, source_size): source, source_size, weight, target.

    Sources in code-point order, null last, take ``weights`` in turn.  The
    targets add up to all sizes; none exceeds ``max_passes`` times its source,
    and what a capped source leaves is shared among the others by weight.  In
    the order of size per weight the capped sources come first, and a source is
    capped when its cap is below its share of what the earlier ones leave.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.select(
        "source", "source_size", F.element_at(cycle, ((F.row_number().over(named) - 1) % len(weights) + 1).cast("int")).alias("weight")
    ).withColumn("_cap", F.col("source_size") * F.lit(float(max_passes)))
    order = Window.orderBy(F.col("_cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = ranked.withColumn("_level", left / weight_left)
    capped = F.col("_cap") <= F.col("_level") * F.col("weight")
    level = level.withColumn("_shared", F.min(F.when(~capped, F.struct(F.col("_cap") / F.col("weight"), F.col("_level")))).over(everything)["_level"])
    return level.select("source", "source_size", "weight", F.when(capped, F.col("_cap")).otherwise(F.col("_shared") * F.col("weight")).alias("target"))


def schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """The mix as slots: position, source, block, pass (0 for the first time through the source).

    The cumulative targets are cut into cells, so a point finds its source by
    an equal-key join.  A source's slots are ranked in chunks of positions.
    """
    spark = targets.sparkSession
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    slots = round(total / block_words)
    order = Window.orderBy(F.col("source").asc_nulls_last())
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    ends = targets.where("target > 0").select(
        "source", F.ceil(F.col("source_size") / block_words).alias("_blocks"), (F.sum("target").over(upto) / total).alias("_end")
    )
    # The last range is open above, so that rounding loses no point.
    ranges = ends.select(
        "source", "_blocks",
        F.lag("_end", 1, 0.0).over(order).alias("_low"),
        F.when(F.lead("_blocks").over(order).isNull(), 2.0).otherwise(F.col("_end")).alias("_high"),
    )
    last_cell = F.least(F.floor(F.col("_high") * CELLS), F.lit(CELLS - 1))
    cells = ranges.withColumn("_cell", F.explode(F.sequence(F.least(F.floor(F.col("_low") * CELLS), last_cell), last_cell)))
    points = spark.range(slots).select(F.col("id").alias("position"), ((F.col("id") * F.lit(GOLDEN)) % 1).alias("_point"))
    points = points.withColumn("_cell", F.floor(F.col("_point") * CELLS))
    hits = points.join(cells, "_cell").where("_point >= _low AND _point < _high")
    hits = hits.select("position", "source", "_blocks", F.shiftright("position", 13).alias("_chunk"), F.lit(1).alias("_one"))
    ranked = running_start(hits, "source", "_chunk", ["position"], "_one", "_rank")
    return ranked.select("position", "source", (F.col("_rank") % F.col("_blocks")).alias("block"), F.floor(F.col("_rank") / F.col("_blocks")).alias("pass"))


def mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_passes: int = 3, block_words: int = 64) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken.

    ``taken`` counts the words that the mix takes from the document, repeats
    included: a document's words lie in one or more blocks of its source, and
    each pass over a block takes them once.  A slot past the last allowed pass
    takes nothing.  Documents without words take part with nothing; rows that
    repeat are documents of their own.  Reruns give the same mix, as the order
    of documents comes from hashes of doc_id.
    """
    thin = materialize(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")), "mix-sizes")
    sizes = thin.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(source_targets(sizes, weights, max_passes), "mix-targets")
    hashed = F.xxhash64("doc_id", F.lit("mix"))
    laid = running_start(
        thin.withColumns({"_order": hashed, "_bucket": hash_bucket(hashed, bucket_bits(thin.count()))}),
        "source", "_bucket", ["_order", "doc_id", "size"], "size", "_start",
    ).drop("_order", "_bucket")
    slots = schedule(targets, block_words).where(F.col("pass") < max_passes)
    passes = slots.groupBy(F.col("source").alias("_source"), F.col("block").alias("_number")).agg(F.count("*").alias("_passes"))
    pieces = (
        laid.where("size > 0")
        .withColumn("_end", F.col("_start") + F.col("size"))
        .withColumn("_block", F.explode(F.sequence(F.floor(F.col("_start") / block_words), F.floor((F.col("_end") - 1) / block_words))))
    )
    words = F.least("_end", (F.col("_block") + 1) * block_words) - F.greatest("_start", F.col("_block") * block_words)
    taken = (
        pieces.join(passes, pieces["source"].eqNullSafe(passes["_source"]) & (pieces["_block"] == passes["_number"]), "left")
        .groupBy("doc_id", "source", "size", "_start")
        .agg(F.coalesce(F.sum(words * F.col("_passes")), F.lit(0)).alias("taken"))
        .drop("_start")
    )
    taken = taken.unionByName(thin.where("size = 0").withColumn("taken", F.lit(0).cast("long")))
    return taken.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``.

    A document comes as often as the mix takes its words, rounded to whole
    documents: not at all, or up to ``max_passes`` times.  ``doc_id`` should be
    unique; rows that share one all come as often as the most taken of them.
    """
    copies = mix(docs, **options).where("size > 0").groupBy(F.col("doc_id").alias("_id")).agg(
        F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias("_copies")
    )
    chosen = docs.join(copies.where("_copies > 0"), F.col("doc_id").eqNullSafe(F.col("_id")))
    return chosen.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)
