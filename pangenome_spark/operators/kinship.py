"""Relatedness of samples from their genotypes.

Every count for a pair of samples is a sum of products over sites, so pairs come from blocks of the samples-by-samples
matrix and no site lists its pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pangenome_spark.operators.pairwise import all_pairs
from pangenome_spark.operators.population import summed_products
from pangenome_spark.session import materialize


def genotype_indicators(genotypes: DataFrame) -> DataFrame:
    """sample_id, kind, row and x, so that the product of two samples' ``x`` summed over the rows of a kind counts sites.

    Kinds: ``called`` both have a call; ``het`` both have two different alleles; ``weighted`` called, with sites of two
    different alleles doubled; ``allele`` alleles both have; ``twice`` alleles both have twice; ``same_het`` the same two alleles.
    """
    a, b = (F.split("gt", "/")[k] for k in (0, 1))
    site, het, hom = F.col("site_id"), a != b, a == b

    def entry(kind: str, row, x=1.0, when=None):
        value = F.struct(F.lit(kind).alias("kind"), row.alias("row"), F.lit(x).cast("double").alias("x"))
        return value if when is None else F.when(when, value)

    of = lambda text: F.concat_ws("/", site, text)
    entries = F.array_compact(F.array(
        entry("called", site), entry("weighted", site, F.when(het, 2.0).otherwise(1.0)), entry("het", site, when=het),
        entry("allele", of(a)), entry("allele", of(b), when=het), entry("twice", of(a), when=hom),
        entry("same_het", of(F.concat_ws("/", F.least(a, b), F.greatest(a, b))), when=het)))
    return genotypes.filter(F.col("gt") != "./.").select("sample_id", F.explode(entries).alias("e")).select("sample_id", "e.*")


def sample_pairs(genotypes: DataFrame, samples: DataFrame) -> DataFrame:
    """sample_a < sample_b, sites, similarity, kinship for every pair of samples.

    ``sites`` have a call in both. ``similarity`` is the mean share of alleles in common, null without such a site. ``kinship``
    is (same heterozygotes - 2 * opposite homozygotes) / (heterozygotes of one + of the other), null without any heterozygote.
    """
    names = samples.select("sample_id").na.drop().distinct()
    ids = materialize(names.withColumn("i", (F.row_number().over(Window.orderBy("sample_id")) - 1).cast("long")))
    sums = summed_products(genotype_indicators(genotypes).join(ids, "sample_id").select("kind", "row", "i", "x")).filter("i < j")
    total = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("product"))), F.lit(0.0)).alias(kind)
    counts = sums.groupBy("i", "j").agg(*map(total, ("called", "het", "weighted", "allele", "twice", "same_het")))
    # (1 + het) * (1 + het) summed is called + the hets of one + those of the other + het in both
    counts = counts.withColumn("hets", F.expr("weighted - called - het")).withColumn("opposite", F.expr("called - hets + het - twice"))
    a, b = (ids.select(F.col("sample_id").alias(f"sample_{side}"), F.col("i").alias(k)) for side, k in (("a", "i"), ("b", "j")))
    return (all_pairs(ids, "sample_id").withColumnsRenamed({"set_a": "sample_a", "set_b": "sample_b"})
            .join(counts.join(a, "i").join(b, "j"), ["sample_a", "sample_b"], "left")
            .select("sample_a", "sample_b", F.coalesce("called", F.lit(0)).cast("long").alias("sites"),
                    F.when(F.col("called") > 0, F.expr("(allele + twice) / (2 * called)")).alias("similarity"),
                    F.when(F.col("hets") > 0, F.expr("(same_het - 2 * opposite) / hets")).alias("kinship")))
