"""What variant alleles do to the proteins of annotated transcripts.

A transcript is the distinct CDS intervals that share contig, strand and one parent. Its coding sequence joins them
by start, reverse-complemented on the minus strand, without the phase of the interval that is read first.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pangenome_spark.functions.sequence import ordered_concat, revcomp
from pangenome_spark.operators.intervals import interval_join
from pangenome_spark.operators.paths import path_stretches

# the standard genetic code: amino acids of the codons TTT, TTC, TTA, TTG, TCT, ... GGG, each letter in the order TCAG
BASES = "TCAG"
AMINO_ACIDS = "FFLLSSSSYY**CC*WLLLLPPPPHHQQRRRRIIIMTTTTNNKKSSRRVVVVAAAADDEEGGGG"
TRANSCRIPT = ["contig", "strand", "transcript"]


def coding_transcripts(features: DataFrame, tiles: DataFrame) -> DataFrame:
    """TRANSCRIPT, phase, cds (start, end and the coding bases before each interval), and bases (joined by start, forward strand).

    ``tiles`` spell the reference's contigs (``path_name`` is the contig). Transcripts whose intervals overlap or lie beyond
    their contig are left out.
    """
    cds = (features.filter((F.col("type") == "CDS") & (F.col("end") > F.col("start")))
           .select("contig", "strand", F.explode("parents").alias("transcript"), "start", "end", F.coalesce("phase", F.lit(0)).alias("phase"))
           .groupBy(*TRANSCRIPT, "start", "end").agg(F.min("phase").alias("phase")))
    lengths = tiles.groupBy(F.col("path_name").alias("contig")).agg(F.max(F.col("start") + F.length("seq")).alias("contig_end"))
    intervals = F.array_sort(F.collect_list(F.struct("start", "end", "phase")))
    whole = cds.join(lengths, "contig").groupBy(*TRANSCRIPT, "contig_end").agg(intervals.alias("x"))
    overlaps = F.exists(F.transform("x", lambda c, i: (i > 0) & (c["start"] < F.col("x")[F.greatest(i - 1, F.lit(0))]["end"])), lambda o: o)
    whole = whole.filter(~overlaps & (F.element_at("x", -1)["end"] <= F.col("contig_end")) & (F.col("x")[0]["start"] >= 0))
    phase = F.when(F.col("strand") == "-", F.element_at("x", -1)["phase"]).otherwise(F.col("x")[0]["phase"])
    before = lambda i: F.aggregate(F.slice("x", 1, i), F.lit(0).cast("long"), lambda n, c: n + c["end"] - c["start"])
    whole = whole.select(*TRANSCRIPT, phase.alias("phase"), F.transform("x", lambda c, i: F.struct(
        c["start"].alias("c_start"), c["end"].alias("c_end"), before(i).alias("before"))).alias("cds"))
    each = whole.select(*TRANSCRIPT, F.explode("cds").alias("c")).select(
        *TRANSCRIPT, F.col("contig").alias("path_name"), F.col("c.c_start").alias("start"), F.col("c.c_end").alias("end"))
    bases = path_stretches(each, tiles).select(*[F.coalesce(c, F.lit("")).alias(c) for c in TRANSCRIPT], "start", "seq").groupBy(*TRANSCRIPT).agg(
        ordered_concat(F.collect_list(F.struct("start", "seq")), "start", "seq").alias("bases"))
    return whole.withColumn("strand", F.coalesce("strand", F.lit(""))).join(bases, TRANSCRIPT)


def shared_ends(ref: pd.Series, alt: pd.Series) -> pd.DataFrame:
    """How many letters two alleles share at the start, and how many of the rest at the end."""
    found = []
    for a, b in zip(ref, alt, strict=True):
        head = len(os.path.commonprefix((a, b)))
        found.append((head, len(os.path.commonprefix((a[head:][::-1], b[head:][::-1])))))
    return pd.DataFrame(found, columns=["head", "tail"])


def allele_changes(alleles: DataFrame) -> DataFrame:
    """site_id, allele_idx, v_contig, from, to (the reference bases an alternative allele changes) and put (what it has there)."""
    ref = alleles.filter("allele_idx = 0").select("site_id", F.col("seq").alias("ref"))
    d = alleles.filter("allele_idx > 0").join(ref, "site_id").withColumn("e", F.pandas_udf(shared_ends, "head int, tail int")("ref", "seq"))
    start = F.col("pos") - 1 + F.col("e.head")
    return d.select("site_id", "allele_idx", F.col("contig").alias("v_contig"), start.alias("from"),
                    (start + F.length("ref") - F.col("e.head") - F.col("e.tail")).alias("to"),
                    F.substring("seq", F.col("e.head") + 1, F.length("seq") - F.col("e.head") - F.col("e.tail")).alias("put"))


def protein(bases: Column) -> Column:
    """The amino acids of whole codons, as an array; X for codons with other letters than A, C, G, T."""
    def amino_acid(codon: Column) -> Column:
        place = [F.instr(F.lit(BASES), F.substring(codon, k, 1)) - 1 for k in (1, 2, 3)]
        known = F.substring(F.lit(AMINO_ACIDS), 16 * place[0] + 4 * place[1] + place[2] + 1, F.lit(1))
        return F.when(codon.rlike("^[ACGT]{3}$"), known).otherwise("X")

    return F.transform(F.regexp_extract_all(bases, F.lit("..."), 0), amino_acid)


def consequences(changes: DataFrame, transcripts: DataFrame) -> DataFrame:
    """contig, transcript, strand, site_id, allele_idx, consequence of every change that touches a transcript's coding bases."""
    each = transcripts.select(*TRANSCRIPT, F.explode("cds").alias("c")).select(*TRANSCRIPT, "c.*")
    # an insertion lies inside an interval when the bases on both of its sides do
    insertion = F.col("from") == F.col("to")
    spans = changes.withColumns({"lo": F.when(insertion, F.col("from") - 1).otherwise(F.col("from")),
                                 "hi": F.when(insertion, F.col("to") + 1).otherwise(F.col("to"))})
    hits = interval_join(spans, each, [("v_contig", "contig")], ("lo", "hi"), ("c_start", "c_end"))
    hits = hits.withColumn("inside", (F.col("c_start") <= F.col("lo")) & (F.col("hi") <= F.col("c_end"))).filter(F.col("inside") | ~insertion)
    # the change's place among the joined coding bases; null where no interval holds all of it
    at = F.max(F.when(F.col("inside"), F.col("before") + F.col("from") - F.col("c_start"))).alias("at")
    d = hits.groupBy(*TRANSCRIPT, "site_id", "allele_idx", "from", "to", "put").agg(at).join(transcripts.drop("cds"), TRANSCRIPT)

    removed, minus = F.col("to") - F.col("from"), F.col("strand") == "-"
    total = F.length("bases")
    start = F.when(minus, total - F.col("at") - removed).otherwise(F.col("at")) - F.col("phase")
    codons = F.greatest(F.lit(0), F.floor((total - F.col("phase")) / 3))
    grown = F.length("put") - removed
    codons_after = F.greatest(F.lit(0), F.floor((total + grown - F.col("phase")) / 3))
    # a substitution changes only the codons it touches
    first, last = F.greatest(F.lit(0), F.floor(start / 3)), F.least(codons, F.floor((start + removed - 1) / 3) + 1)
    d = d.withColumns({"grown": grown, "codons": codons, "codons_after": codons_after, "lo": F.col("phase") + 3 * first, "hi": F.col("phase") + 3 * last})
    changed = F.concat(F.expr("substring(bases, 1, int(at))"), "put", F.expr("substring(bases, int(at + to - from + 1))"))

    def touched(bases: Column) -> Column:
        from_left = F.when(minus, F.length(bases) - F.col("hi")).otherwise(F.col("lo"))
        part = F.substring(bases, (from_left + 1).cast("int"), F.greatest(F.lit(0), F.col("hi") - F.col("lo")).cast("int"))
        return protein(F.when(minus, revcomp(part)).otherwise(part))

    same_length = (F.col("grown") == 0) & F.col("at").isNotNull()
    d = d.withColumns({"old": F.when(same_length, touched(F.col("bases"))), "new": F.when(same_length, touched(changed))})
    new_stop = F.exists(F.zip_with("old", "new", lambda a, b: (b == "*") & (a != "*")), lambda x: x)
    what = (F.when(F.col("at").isNull(), "boundary").when(F.col("grown") % 3 != 0, "frameshift")
            .when((F.col("grown") != 0) & (F.col("codons") != F.col("codons_after")), "inframe_indel")
            .when((F.col("grown") != 0) | (F.col("old") == F.col("new")), "synonymous").when(new_stop, "nonsense").otherwise("missense"))
    return d.select("contig", "transcript", F.when(F.col("strand") != "", F.col("strand")).alias("strand"), "site_id",
                    F.col("allele_idx").cast("int"), what.alias("consequence"))
