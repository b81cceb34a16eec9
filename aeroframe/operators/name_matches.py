"""Suggesting which known sites an unknown site name may mean, by the letter groups they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeroframe.operators.cleaning import unicode_fold

GROUP_LETTERS = 3


def _with_groups(names: DataFrame, column: str) -> DataFrame:
    """Adds the distinct ``groups`` of successive letters of ``column``, whatever its case, blanks and Unicode form."""
    folded = F.regexp_replace("_folded", r"[ \t\r\n]+", " ")
    text = F.concat(F.lit(" "), F.trim(folded), F.lit(" "))
    places = F.sequence(F.lit(1), F.greatest(F.length(text) - GROUP_LETTERS + 1, F.lit(1)))
    groups = F.transform(places, lambda p: F.substring(text, p, F.lit(GROUP_LETTERS)))
    groups = F.array_distinct(F.filter(groups, lambda g: F.length(g) == GROUP_LETTERS))
    return names.withColumn("_folded", unicode_fold(column)).withColumn("groups", groups).drop("_folded")


def _similar(asked: DataFrame, spellings: DataFrame, top: int) -> DataFrame:
    """The ``top`` most similar sites of each name among those that share one of its ``asked`` groups."""
    candidates = asked.select("name", "groups", F.explode("asked").alias("group")).join(
        spellings.select("site_id", F.col("groups").alias("_others"), F.explode("groups").alias("group")), "group"
    )
    shared = F.size(F.array_intersect("groups", "_others"))
    similarity = shared / (F.size("groups") + F.size("_others") - shared)
    # A site that shares several groups, or has several spellings, counts once.
    pairs = candidates.drop("group").distinct().groupBy("name", "site_id").agg(F.max(similarity).alias("similarity"))
    order = Window.partitionBy("name").orderBy(F.desc("similarity"), "site_id")
    return pairs.withColumn("match_rank", F.row_number().over(order)).where(F.col("match_rank") <= top)


def similar_sites(names: DataFrame, spellings: DataFrame, top: int = 3) -> DataFrame:
    """``name, match_rank, site_id, similarity``: the most similar sites of each name, the best first.

    ``names`` has distinct ``name``; ``spellings`` has ``site_id, spelling``.  The similarity of two texts is the
    share of their letter groups that both have, and a site's is that of its best spelling; equal ones
    follow their ``site_id``.  Sites without a common group are left out.

    Common groups would pair most names with most sites, so first only the rarer half of a name's groups
    is looked up.  A site found by none of these shares at most the other half.  Names whose last wanted
    match is better than that are done; only the others look up all their groups.
    """
    spellings = _with_groups(spellings, "spelling").select("site_id", "groups").distinct()
    names = _with_groups(names.select("name"), "name")
    counts = spellings.select(F.explode("groups").alias("group")).groupBy("group").agg(F.count(F.lit(1)).alias("n"))
    ranked = names.select("name", "groups", F.explode("groups").alias("group")).join(counts, "group", "left")
    by_rarity = F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "group")))["group"]
    ranked = ranked.groupBy("name", "groups").agg(by_rarity.alias("by_rarity"))
    half = F.ceil(F.size("groups") / 2).cast("int")
    rarer = ranked.select("name", "groups", F.slice("by_rarity", F.lit(1), half).alias("asked"))
    first = _similar(rarer, spellings, top)

    unseen = (F.size("groups") - half) / F.size("groups")
    last = first.where(F.col("match_rank") == top).select("name", F.col("similarity").alias("_last"))
    settled = names.join(last, "name").where(F.col("_last") > unseen).select("name")
    others = names.join(settled, "name", "left_anti").withColumn("asked", F.col("groups"))
    found = first.join(settled, "name", "left_semi").unionByName(_similar(others, spellings, top))
    return found.select("name", "match_rank", "site_id", "similarity")
