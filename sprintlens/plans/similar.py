"""Backlog items that were entered twice: titles that share nearly all of their terms.

Items with the same terms form one class, and only classes are compared.  Two sets
with a Jaccard similarity of at least 4/5 share one of their rarest terms (the prefix
filter of set similarity joins), and their sizes are within the same ratio, so a class
meets only those that have such a term and a fitting size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlens.operators.text import stop_term_list
from sprintlens.plans.followup import prepare
from sprintlens.session import cut_lineage, spread_for_cpu
from sprintlens.sources.tables import load


def _four_fifths(n: Column) -> Column:
    """The least whole number that is at least 4/5 of ``n``."""
    return F.floor((4 * n + 4) / 5).cast("int")


def near_sets(classes: DataFrame) -> DataFrame:
    """Pairs of different sets with a Jaccard similarity of at least 4/5: ``a``, ``b``, ``similarity``.

    ``classes`` has a unique ``id`` and distinct, non-empty ``terms``.
    """
    single = classes.select("id", F.explode("terms").alias("term"))
    rarity = single.groupBy("term").agg(F.count("*").alias("n"))
    ranked = single.join(rarity, "term").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "term"))).alias("ranked"))
    size = F.size("ranked")
    prefix = F.slice("ranked", F.lit(1), size - _four_fifths(size) + 1)
    rare = cut_lineage(ranked.select("id", size.alias("size"), F.explode(prefix).alias("r")).select("id", "size", "r.term"))
    # Different sets of one size are that alike from nine terms on: then 8 of 10 are in both.
    sizes = F.sequence(_four_fifths(F.col("size")), F.col("size"))
    larger = rare.select(F.col("id").alias("a"), F.col("size").alias("size_a"), "term", F.explode(
        F.filter(sizes, lambda other: (other < F.col("size")) | (other >= 9))).alias("size"))
    meeting = larger.join(rare.withColumnRenamed("id", "b"), ["term", "size"])
    pairs = meeting.where((F.col("size") < F.col("size_a")) | (F.col("b") < F.col("a"))).select("a", "b").distinct()
    for side in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("id").alias(side), F.col("terms").alias(f"terms_{side}")), side)
    both = F.size(F.array_intersect("terms_a", "terms_b"))
    either = F.size("terms_a") + F.size("terms_b") - both
    return pairs.where(5 * both >= 4 * either).select("a", "b", (both / either).alias("similarity"))


def similar_backlog_items(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of features and tasks whose titles have at least four fifths of their terms in common."""
    sheets = [load(spark, folder, table).select(F.lit(name).alias("dataset"), "pk_id", F.col("title").alias("text"))
              for name, table in (("feature", "app_features"), ("task", "dev_tasks"))]
    titles = spread_for_cpu(sheets[0].union(sheets[1]).where("text is not null"))
    stops = stop_term_list(load(spark, folder, "stop_terms"))
    terms = F.sort_array(F.array_distinct("tokens")).alias("terms")
    items = prepare(titles, stops).select("dataset", "pk_id", terms).where(F.size("terms") > 0)
    items = cut_lineage(items.dropDuplicates(["dataset", "pk_id"]))
    classes = cut_lineage(items.select("terms").distinct().withColumn("id", F.monotonically_increasing_id()))
    members = items.join(classes, "terms").select("id", F.struct("dataset", "pk_id").alias("item"))
    links = near_sets(classes).unionByName(classes.select(F.col("id").alias("a"), F.col("id").alias("b"), F.lit(1.0).alias("similarity")))
    pairs = links.join(members.select(F.col("id").alias("a"), F.col("item").alias("x")), "a").join(
        members.select(F.col("id").alias("b"), F.col("item").alias("y")), "b")
    pairs = pairs.where((F.col("a") != F.col("b")) | (F.col("x") < F.col("y")))
    first, second = F.least("x", "y"), F.greatest("x", "y")
    return pairs.select(first["dataset"].alias("dataset_a"), first["pk_id"].alias("pk_id_a"),
                        second["dataset"].alias("dataset_b"), second["pk_id"].alias("pk_id_b"), "similarity")
