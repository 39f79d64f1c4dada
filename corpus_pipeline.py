"""From raw documents to token ids of a clean, mixed training corpus.

Stages run in order. Each takes what its predecessor kept, and each but the last returns
the columns of the documents table:

1. language: texts whose words belong to no known language go.
2. repeated lines: lines that an earlier document has go, and with them emptied documents.
3. near duplicates: of each group of near-duplicate documents one stays.
4. source mix: documents are drawn, some of them repeatedly, so that sources have their target weights.
5. tokens: whole texts become SentencePiece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscreen.llm.language import UNKNOWN, identify_languages
from riskscreen.llm.near_duplicates import near_duplicates
from riskscreen.llm.pieces import encode_pieces
from riskscreen.llm.repeated_lines import without_repeated_lines
from riskscreen.llm.scratch import Scratch
from riskscreen.llm.source_mix import copies, mix_plan, place, plain_weight, word_count
from riskscreen.session import work_dir
from riskscreen.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
LEAST_CLARITY = 0.5  # mean probability of the likeliest language of each word
SEED = 29


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose words belong to known languages, one or several.

    The model learns from the documents that have a lang. Null texts and texts without a
    letter go. If no document has a lang, all texts with a letter stay.
    """
    docs = docs.select(*COLUMNS)
    if docs.where("lang is not null and length(text) > 0").isEmpty():
        return docs.where(F.col("text").rlike("\\p{L}"))
    found = identify_languages(docs, docs, keep=COLUMNS)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("clarity") >= LEAST_CLARITY)).select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines of 10 or more characters that an earlier document has.

    n_chars follows the remaining text. Documents of which only white space remains go.
    """
    left = without_repeated_lines(docs.select(*COLUMNS), Scratch(spark, "repeated_lines"))
    left = left.where((F.col("n_dropped") == 0) | F.col("text").rlike("[^\\x20\\x09-\\x0D]"))
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return left.withColumn("n_chars", F.when(F.col("n_dropped") > 0, length).otherwise(F.col("n_chars"))).select(*COLUMNS)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group linked by 80 % or more of their five-word shingles.

    Rows with the same doc_id and text become one. Rows without doc_id stay.
    """
    docs, row = docs.select(*COLUMNS), ["doc_id", "version"]
    found = near_duplicates(docs, size=5, percent=80)
    docs = docs.withColumn("version", F.xxhash64("text"))
    repeated = found.where("kept and doc_id is not null").groupBy(*row).count().where("count > 1").select(*row)
    gone = found.where("not kept").select(*row).distinct().union(repeated)
    kept = docs.join(gone, row, "left_anti")
    if not repeated.isEmpty():
        kept = kept.unionByName(docs.join(repeated, row, "left_semi").dropDuplicates(row))
    return kept.select(*COLUMNS)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: sources weigh 1, 2, 3 in turn, with at most three copies."""
    docs = docs.select(*COLUMNS).withColumns({"size": word_count("text"), "place": place("doc_id", plain_weight("text"), SEED)})
    scratch = Scratch(spark, "source_mix")
    sizes = scratch.store(docs.select("doc_id", "source", "size", "place"))
    plan = mix_plan(sizes, scratch)
    mixed = docs.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).withColumn("copies", copies())
    mixed = mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return mixed.select(*COLUMNS)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text."""
    return encode_pieces(docs)


STAGES = [
    ("language", keep_known_languages),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("source_mix", mix_by_source),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each stage's result is stored and read back."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        folder = work_dir(spark, f"corpus/{name}")
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
