"""Mixing sources to target weights.

Every source gets a share of the mix by its weight, up to a number of whole
passes over it. A document's expected copies are its source's target divided
by the source's size. The whole part is certain; for the rest the documents
are ranked by Pareto order sampling: random odds divided by the odds of being
included, smallest first, until the source has its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.stages import stored

#: Ranges into which ranks are first summed up, so that only the range with the cut is sorted.
RANK_RANGES = 4096

WORD = r"[^ \t-\r]+"


def source_targets(sources: DataFrame, max_passes: int) -> DataFrame:
    """Add each source's ``target`` to rows of ``source_size`` and ``weight``.

    The targets add up to the sum of the sizes, in proportion to the weights;
    a source stops at ``max_passes`` times its size and the others share what
    it leaves. Sources reach that cap in the order of size per weight, so the
    target per unit of weight is settled at the first source in this order
    that stays within its cap when all before it are capped.
    """
    cap = max_passes * F.col("source_size")
    everything = Window.partitionBy()
    by_cap = Window.orderBy(F.col("source_size") / F.col("weight"), "_place")
    left = max_passes * F.col("source_size") + F.sum("source_size").over(everything) - F.sum(cap).over(by_cap.rowsBetween(Window.unboundedPreceding, 0))
    weight_left = F.col("weight") + F.sum("weight").over(everything) - F.sum("weight").over(by_cap.rowsBetween(Window.unboundedPreceding, 0))
    settled = F.when(F.col("_level") * F.col("weight") <= cap, F.struct(F.col("source_size") / F.col("weight"), F.col("_level").alias("level")))
    return (
        sources.withColumn("_level", left / weight_left)
        .withColumn("_level", F.min(settled).over(everything)["level"])
        .withColumn("target", F.least(cap.cast("double"), F.col("_level") * F.col("weight")))
        .drop("_level")
    )


def _measured(docs: DataFrame, size: Column | None, priority: Column | None, *columns: Column) -> DataFrame:
    words = F.regexp_count("text", F.lit(WORD)) if size is None else size
    return docs.select(
        "doc_id",
        "source",
        F.coalesce(words, F.lit(0)).cast("long").alias("size"),
        (F.lit(1.0) if priority is None else priority).cast("double").alias("_priority"),
        *columns,
    )


def _ranked(measured: DataFrame, targets: DataFrame, max_passes: int, seed: int) -> DataFrame:
    """Certain copies of each document, and the rank by which those of its source get a further one."""
    passes = F.col("target") / F.col("source_size") * F.col("_priority") / F.col("_usual")
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    part = F.col("_expected") - F.col("_certain")
    # Odds of u over odds of the part, u (1 - p) / ((1 - u) p), as the share x / (1 + x), which keeps their order.
    above, below = F.col("_u") * (1 - part), (1 - F.col("_u")) * part
    return (
        measured.join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_expected", F.when(F.col("size") > 0, F.least(F.lit(float(max_passes)), passes)).otherwise(0.0))
        .withColumn("_certain", F.floor("_expected"))
        .withColumn("_u", uniform)
        .withColumn("_rank", F.when((F.col("size") > 0) & (F.col("_certain") < max_passes), above / (above + below)))
    )


def take_mix(docs: DataFrame, max_passes: int = 3, seed: int = 17) -> DataFrame:
    """``docs``, each as often as ``mix_sources`` takes it.

    The draw leaves one number for each source, the last rank that gets a
    further copy. With these, every document's copies follow from its own row,
    so the texts need no shuffle.
    """
    drawn, targets = _draw(docs, None, None, None, max_passes, seed)
    last = drawn.filter(F.col("copies") > F.col("_certain")).groupBy(F.col("_place").alias("_of")).agg(F.max("_rank").alias("_last"))
    plan = stored(targets.join(last, F.col("_place") == F.col("_of"), "left").drop("_of"), "mix-plan")
    ranked = _ranked(_measured(docs, None, None, F.struct("*").alias("_document")), plan, max_passes, seed)
    copies = F.col("_certain") + F.coalesce(F.col("_rank") <= F.col("_last"), F.lit(False)).cast("int")
    repeated = ranked.withColumn("_copies", copies.cast("int")).filter("_copies > 0")
    return repeated.select("_document", F.explode(F.sequence(F.lit(1), "_copies"))).select("_document.*")


def mix_sources(
    docs: DataFrame,
    size: Column | None = None,
    weights: DataFrame | None = None,
    priority: Column | None = None,
    max_passes: int = 3,
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored. ``size`` is the number of words of the text unless given; null
    counts as 0. ``weights`` has one row of ``source`` and a positive
    ``weight`` per source (a source it lacks is left out of the result); by
    default the sources in code-point order, null last, weigh 1, 2, 3, 1, 2, 3
    and so on. ``priority``, a positive number, makes some documents of a
    source likelier than others.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and
    ``copies`` (0 to ``max_passes``) for every row of ``docs``. A document of
    no size is never taken. The draw depends on ``doc_id`` and ``seed``
    alone, so a rerun agrees and rows that repeat an id share their fate. A
    source's words miss its target by half of one document's size at most,
    or by half of its copies' where rows repeat.
    """
    drawn, _ = _draw(docs, size, weights, priority, max_passes, seed)
    return drawn.drop("_place", "_certain", "_rank")


def _draw(docs: DataFrame, size: Column | None, weights: DataFrame | None, priority: Column | None, max_passes: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """The result of ``mix_sources`` with each document's place in the draw, and the targets of the sources."""
    measured = stored(_measured(docs, size, priority), "mix-sizes")
    sources = measured.groupBy(F.col("source").alias("_source")).agg(
        F.sum("size").alias("source_size"), F.try_divide(F.sum(F.col("size") * F.col("_priority")), F.sum("size")).alias("_usual")
    )
    sources = sources.withColumn("_place", F.row_number().over(Window.orderBy(F.col("_source").asc_nulls_last())))
    if weights is None:
        sources = sources.withColumn("weight", (F.col("_place") - 1) % 3 + 1)
    else:
        named = weights.select(F.col("source").alias("_named"), "weight")
        sources = sources.join(named, F.col("_source").eqNullSafe(F.col("_named")))
    targets = source_targets(sources, max_passes).select("_source", "_place", "_usual", "source_size", "target")

    drawn = _ranked(measured, targets, max_passes, seed).withColumn("_range", F.floor(F.col("_rank") * RANK_RANGES))

    # Where do the ranked documents of a source reach the words that its certain copies leave open?
    # One sum per source and range of ranks finds the range; only its documents are sorted.
    of_source = Window.partitionBy("_place")
    ranked = F.sum("_words").over(of_source.orderBy("_range"))
    cut = (
        drawn.groupBy("_place", "_range")
        .agg(F.sum(F.when(F.col("_range").isNotNull(), F.col("size")).otherwise(0)).alias("_words"), F.sum(F.col("_certain") * F.col("size")).alias("_sure"), F.first("target").alias("_target"))
        .withColumn("_open", F.col("_target") - F.sum("_sure").over(of_source) - ranked + F.col("_words"))
        .filter(F.col("_range").isNotNull() & (F.col("_words") >= F.col("_open")))
        .groupBy(F.col("_place").alias("_cut_place"))
        .agg(F.min(F.struct("_range", "_open")).alias("_cut"))
    )
    placed = drawn.join(cut, F.col("_place") == F.col("_cut_place"), "left")
    in_cut = F.col("_range") == F.col("_cut._range")
    at_rank = F.sum("size").over(Window.partitionBy("_place", "_rank"))
    before = F.sum("size").over(of_source.orderBy("_rank")) - at_rank
    columns = ["doc_id", "source", "size", "source_size", "target", "_place", "_certain", "_rank"]
    sorted_part = placed.filter(in_cut).select(*columns, (F.col("_certain") + (before + at_rank / 2 < F.col("_cut._open")).cast("int")).cast("int").alias("copies"))
    taken = F.coalesce(F.col("_range") < F.col("_cut._range"), F.col("_range").isNotNull())
    whole = placed.filter(~F.coalesce(in_cut, F.lit(False))).select(*columns, (F.col("_certain") + taken.cast("int")).cast("int").alias("copies"))
    return whole.unionByName(sorted_part), targets
