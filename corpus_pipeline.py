"""From raw documents to packed training sequences.

Toxic documents go; of near duplicates one stays; strings that earlier documents hold
are cut out; the sources are mixed to their target weights; the mix is packed into
sequences. Every stage reads the table the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributa.llm import jaccard, mixing, packing, repeated_strings, toxicity
from tributa.llm.common import staged, table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.3; the labelled documents teach the score.

    Documents without text or id are judged like others, and repeated rows each.
    """
    taught = toxicity.teaching_rows(docs, table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs, taught, COLUMNS).filter("score < 0.3").select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group linked by four fifths of their five-word shingles.

    Rows that repeat an id count as one document; rows without an id all stay.
    """
    kept = jaccard.near_duplicates(docs).filter("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("rows"))
    rows = docs.select(COLUMNS).join(kept, "doc_id")
    single = rows.filter("rows = 1").select(COLUMNS)
    repeated = rows.filter("rows > 1").select(COLUMNS).dropDuplicates(["doc_id"])
    return single.unionByName(repeated).unionByName(docs.select(COLUMNS).filter("doc_id is null"))


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without strings of 50 bytes or more that earlier ones hold; documents of which nothing is left go.

    Documents that lose nothing stay as they are, empty ones included; a NULL text becomes an empty one.
    """
    left = repeated_strings.remove_repeats(docs, keep=["lang", "source", "n_chars"])
    # Half a character at a cut becomes a replacement mark, which is dropped.
    cut = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    text = F.when(F.col("n_removed") > 0, cut).otherwise(F.col("kept").cast("string"))
    rows = left.withColumn("text", text).filter("n_removed = 0 or trim(text) != ''")
    return rows.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as many times as the mix takes it: not at all, once or twice.

    The last document that a source gives may be taken in part; it stays if that is
    half of it or more. Rows without an id are not tracked and stay as they are.
    """
    known = docs.select(COLUMNS).filter("doc_id is not null")
    _, taken = mixing.mix_sources(known)
    times = taken.filter("size > 0").select("doc_id", F.round(F.col("taken") / F.col("size")).cast("int").alias("times"))
    mixed = known.join(times.filter("times > 0"), "doc_id").withColumn("turn", F.explode(F.sequence(F.lit(1), "times")))
    return mixed.select(COLUMNS).unionByName(docs.select(COLUMNS).filter("doc_id is null"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the sequences of 2048 tokens.

    A document that the mix took twice is packed twice; one without text is a single end mark.
    """
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated strings", cut_repeated_strings),
    ("source mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
