"""Mixing sources to target weights along a time-varying curriculum.

Training time runs from 0 to 1.  Each source has a weight that moves linearly from a
start to an end value; the integral of its schedule is its share of the mix.  A source's
documents, in a fixed random order and repeated as often as needed, form a stream of
words.  Inverting the source's cumulative demand turns a document's place in that stream
into a time, and sorting all documents by time gives the training order, in which every
stretch holds the sources in the proportions scheduled for it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import shared_dir

#: Start and end weight of the first, second and third source, and so on in turn; their
#: means are 5, 2 and 1.  Heavy sources dominate early, light ones gain towards the end.
SCHEDULES = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))
ROWS_PER_PART = 1000


def _targets(sources: DataFrame, schedules: Sequence[tuple[float, float]], most: float) -> DataFrame:
    """Start and end weight and target words of each source (one row per source).

    A source gives at most ``most`` times its words.  Taken by rising ratio of that
    limit to weight, sources fill up one after the other; the level reached by the
    first that does not fill up is the words per unit of weight for all the rest.
    """
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    pick = lambda side: F.element_at(F.array(*(F.lit(float(s[side])) for s in schedules)), F.col("turn") + 1)
    rows = (sources.withColumn("turn", (turn % len(schedules)).cast("int"))
            .withColumns({"start": pick(0), "stop": pick(1)})
            .withColumn("weight", (F.col("start") + F.col("stop")) / 2)
            .withColumn("limit", F.lit(float(most)) * F.col("source_size")))
    every = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rising = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    before = F.coalesce(F.sum("limit").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(every) - before) / rest
    return (rows.withColumn("level", level)
            .withColumn("target", F.least("limit", F.max("level").over(every) * F.col("weight")))
            .select("source", "source_size", "start", "stop", "target"))


def _time(place: Column) -> Column:
    """When a source's cumulative demand reaches ``place`` words."""
    start, stop = F.col("start"), F.col("stop")
    share = place / F.col("target") * (start + stop) / 2
    return 2 * share / (start + F.sqrt(F.greatest(start * start + 2 * (stop - start) * share, F.lit(0.0))))


def mixing_plan(documents: DataFrame, schedules: Sequence[tuple[float, float]] = SCHEDULES,
                most: float = 3.0) -> DataFrame:
    """Each document's part in the mix, which has as many words as all documents.

    Returns, for every row of ``documents``: doc_id, size (words between ASCII white
    space; a missing text has none), source_size, target (words its source should give),
    taken (words the mix takes from it, repeats counted) and times, one per copy.
    Sources take the schedules in turn, ordered by code point with a missing source
    last.  What a source gives differs from its target by at most half a document.

    Only sizes are shuffled.  Sources are split into parts of about a thousand documents
    whose running sums are joined up, so a source with most of the rows is no single task.
    """
    shared_dir(documents.sparkSession)
    sized = documents.select(
        "doc_id", "source",
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id").alias("draw")).checkpoint()
    parts = max(1, sized.count() // ROWS_PER_PART)
    sized = sized.withColumns({"part": F.pmod("draw", F.lit(parts)), "named": F.col("source").isNotNull(),
                               "source": F.coalesce("source", F.lit(""))})
    sums = sized.groupBy("named", "source", "part").agg(F.sum("size").alias("part_size"))
    restored = F.when(F.col("named"), F.col("source")).alias("source")
    targets = _targets(sums.groupBy("named", "source").agg(F.sum("part_size").alias("source_size"))
                       .select(restored, "source_size"), schedules, most)
    targets = targets.withColumns({"named": F.col("source").isNotNull(), "source": F.coalesce("source", F.lit(""))})
    earlier = Window.partitionBy("named", "source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sums.withColumn("offset", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
               .drop("part_size").join(targets, ["named", "source"]))
    inside = (Window.partitionBy("named", "source", "part").orderBy("draw", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    middle = F.col("offset") + F.sum("size").over(inside) - F.col("size") / 2
    copies = F.greatest(F.ceil((F.col("target") - F.col("middle")) / F.col("source_size")), F.lit(0))
    return (sized.join(offsets, ["named", "source", "part"]).withColumn("middle", middle)
            .withColumn("copies", F.when(F.col("source_size") > 0, copies).otherwise(0).cast("int"))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                    F.when(F.col("copies") > 0, F.transform(
                        F.sequence(F.lit(0), F.col("copies") - 1),
                        lambda k: _time(F.col("middle") + k * F.col("source_size"))))
                    .otherwise(F.array().cast("array<double>")).alias("times")))


def in_training_order(plan: DataFrame) -> DataFrame:
    """The plan range-sorted by each document's first time; documents left out come last."""
    return plan.orderBy(F.asc_nulls_last(F.get("times", F.lit(0))), "doc_id")


def mixed_documents(documents: DataFrame, schedules: Sequence[tuple[float, float]] = SCHEDULES,
                    most: float = 3.0) -> DataFrame:
    """The documents of the mix in training order, each as often as the mix takes it.

    Rows that share an id share their places."""
    places = (mixing_plan(documents, schedules, most).dropDuplicates(["doc_id"])
              .select(F.col("doc_id").alias("placed"), F.explode("times").alias("time")))
    # Packed in one column, the documents' own names cannot clash with those of the plan.
    return (documents.select(F.struct("*").alias("document"))
            .join(places, F.col("document.doc_id").eqNullSafe(F.col("placed")))
            .orderBy("time", "placed").select("document.*"))
