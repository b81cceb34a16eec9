"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a sequence of slots of equally many words.  Slot ``i`` belongs to the source
into whose share of the cumulative weights the golden-ratio point ``frac(i * phi)`` falls,
so every stretch of the sequence, short or long, holds the sources close to their
weights.  The n-th slot of a source takes the n-th block of its words, its documents lying
end to end in shuffled order and starting over when they are used up.

Positions and ranks are running sums within bounded groups plus the totals of the groups
before, so no source is sorted or summed in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeroframe.llm.columns import running_totals, word_count
from aeroframe.llm.storage import stored

#: Fractional part of the golden ratio, and of 2**20 times it, so that slot numbers far beyond
#: what a double multiplies exactly still give exact points.
PHI = 0.6180339887498949
PHI_STEP = 0.607787409740351

#: Slots are ranked in groups of 2**16, and a source is laid out in 2**12 parts.
SLOT_GROUP_BITS = 16
PART_BITS = 12


def source_targets(sizes: DataFrame, weights=(5, 2, 1), volume: float = 1.5, most: float = 2.0) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per ``source`` with its ``source_size``.  Sources in code-point order,
    null last, weigh ``weights``, repeating.  They share ``volume`` times all words by weight;
    none gets more than ``most`` times its size, and what is cut off is shared again among the
    rest.  Adds ``weight`` and ``target``.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights))
    table = sizes.withColumn("weight", weight.cast("double")).withColumn("_cap", most * F.col("source_size"))
    # Sources reach their cap in order of cap per weight.  After the first k are full, the rest
    # share what is left at one rate; the final rate is that of the first k whose next source fits.
    full = Window.orderBy(F.col("_cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    left = volume * F.sum("source_size").over(every) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    sharing = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    table = table.withColumn("_rate", left / sharing)
    fits = F.col("_cap") >= F.col("_rate") * F.col("weight")
    rate = F.min_by(F.when(fits, F.col("_rate")), F.when(fits, F.col("_cap") / F.col("weight"))).over(every)
    target = F.least(F.col("_cap"), F.coalesce(rate * F.col("weight"), F.col("_cap")))
    return table.withColumn("target", target).drop("_cap", "_rate")


def slot_point(slot: Column) -> Column:
    """The golden-ratio point in [0, 1) of a slot number."""
    high = F.shiftright(slot, 20) * F.lit(PHI_STEP)
    x = (high - F.floor(high)) + slot.bitwiseAND(F.lit((1 << 20) - 1)) * F.lit(PHI)
    return x - F.floor(x)


def schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """The slots of the mix: ``slot``, its source ``_s``, and ``block``, the slot's rank in the source.

    ``targets`` has one row per source with ``_s`` and ``target``; it is held as one list in each
    task.  A source gets exactly the slots that its target needs: points beyond that are left
    out, and the few that the sequence still owes at its end follow it.
    """
    shares = targets.withColumn("_need", F.ceil(F.round("target") / block_words)).where("_need > 0")
    order = Window.orderBy("_s").rowsBetween(Window.unboundedPreceding, 0)
    shares = shares.select("_s", "_need", F.sum("_need").over(order).alias("_to"))
    n_slots = shares.agg(F.max("_to")).first()[0] or 0
    ends = shares.agg(F.sort_array(F.collect_list(F.struct("_to", "_s", "_need"))).alias("_ends"))
    slots = targets.sparkSession.range(n_slots).withColumnRenamed("id", "slot")
    at = slot_point(F.col("slot")) * F.lit(float(n_slots))
    slots = (
        slots.join(F.broadcast(ends))
        .select("slot", F.inline(F.slice(F.filter("_ends", lambda e: e["_to"] > at), 1, 1)))
        .withColumn("_group", F.shiftright("slot", SLOT_GROUP_BITS))
    )
    earlier = running_totals(slots.groupBy("_s", "_group").agg(F.count(F.lit(1)).alias("_n")), "_s", "_group", "_n")
    rank = F.row_number().over(Window.partitionBy("_s", "_group").orderBy("slot")) - 1
    drawn = slots.withColumn("_rank", rank).join(earlier, ["_s", "_group"])
    drawn = drawn.select("slot", "_s", (F.col("_before") + F.col("_rank")).alias("block"), "_need")
    have = drawn.groupBy("_s").agg(F.count(F.lit(1)).alias("_have"))
    first_owed = F.coalesce("_have", F.lit(0))
    owed = (
        shares.join(have, "_s", "left")
        .where(first_owed < F.col("_need"))
        .select("_s", "_to", "_need", F.explode(F.sequence(first_owed, F.col("_need") - 1)).alias("block"))
        .select((n_slots + F.col("_to") - F.col("_need") + F.col("block")).alias("slot"), "_s", "block")
    )
    return drawn.where("block < _need").drop("_need").unionByName(owed)


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights=(5, 2, 1),
    volume: float = 1.5,
    most: float = 2.0,
    block_words: int = 128,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Sizes and targets per document, and the mix itself.

    The first table has one row per document: its id, ``source``, ``size`` in words,
    ``source_size`` and ``target``.  The second has one row per stretch of a document in the
    mix, in the order of ``slot``: ``slot``, the id, ``pass`` (0 for a document's first use, 1 for
    its second), ``start`` (its first word in the document, from 0) and ``length``.

    A source's lengths add up to its target, rounded to a whole word.  Null and empty texts have
    size 0 and do not enter the mix; a null source is a source of its own; rows with equal ids
    count as separate documents in the mix.  ``seed`` changes the order within sources.  An empty
    table gives two empty ones.
    """
    spread = F.xxhash64(F.lit(seed), F.col(id_col))
    sizes = stored(
        docs.select(
            F.col(id_col).alias("_id"),
            F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
            spread.alias("_order"),
            F.shiftright(spread, 64 - PART_BITS).alias("_part"),
        ),
        "document-sizes",
    )
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, volume, most)
    numbered = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    # Stored, so that its size is known when it is joined.
    targets = stored(targets.withColumn("_s", numbered), "source-targets").withColumnRenamed("source", "_source")
    per_document = sizes.join(targets, sizes["source"].eqNullSafe(targets["_source"])).drop("_source", "weight")

    layout = per_document.where("size > 0")
    earlier = running_totals(layout.groupBy("_s", "_part").agg(F.sum("size").alias("_n")), "_s", "_part", "_n")
    run = Window.partitionBy("_s", "_part").orderBy("_order", "_id").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        layout.withColumn("_within", F.coalesce(F.sum("size").over(run), F.lit(0)))
        .join(earlier, ["_s", "_part"])
        .withColumn("_first", F.col("_before") + F.col("_within"))
        .withColumn("_most", F.round("target").cast("long"))
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(int(-(-most // 1)) - 1))).alias("pass"))
        .withColumn("_first", F.col("_first") + F.col("pass") * F.col("source_size"))
        .withColumn("_last", F.least(F.col("_first") + F.col("size"), F.col("_most")) - 1)
        .where("_first <= _last")
        .select("*", F.explode(F.expr(f"sequence(_first div {block_words}, _last div {block_words})")).alias("block"))
    )
    begin = F.greatest(F.col("_first"), F.col("block") * block_words)
    end = F.least(F.col("_last"), F.col("block") * block_words + (block_words - 1))
    mix = blocks.join(schedule(targets, block_words), ["_s", "block"]).select(
        "slot",
        F.col("_id").alias(id_col),
        "pass",
        (begin - F.col("_first")).alias("start"),
        (end - begin + 1).alias("length"),
    )
    columns = [F.col("_id").alias(id_col), "source", "size", "source_size", "target"]
    return per_document.select(*columns), mix
