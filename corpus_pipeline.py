"""Prepare a training corpus from the table ``documents``.

Each stage takes (spark, docs, data_dir), works on all documents that the stage before it
kept, and returns the documents that go on. The last one returns where each document lies in
the written token file. Stages are written as Parquet, so each can be looked at, and a
lost executor never costs an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipflow.llm.decontamination import contaminated
from shipflow.llm.language import UNKNOWN, identify_languages, train_languages
from shipflow.llm.mixing import mix_sources
from shipflow.llm.near_duplicates import near_duplicates
from shipflow.llm.token_files import token_checksums, write_token_file
from shipflow.session import new_work_dir

#: Predictions less sure than this are rejected.
LANGUAGE_SURE = 0.5
#: Shorter matches with test items are chance: an item of one word would condemn every text that has it.
BENCHMARK_WORDS = 8


def row_key() -> Column:
    """A number that tells rows apart by id and text; never null."""
    return F.xxhash64("doc_id", "text")


def keyed(docs: DataFrame) -> DataFrame:
    """The documents under a number of their own in place of ``doc_id``, so that rows that share an id stay apart."""
    return docs.select(row_key().alias("doc_id"), *[name for name in docs.columns if name != "doc_id"])


def whole_rows(docs: DataFrame) -> DataFrame:
    """Each document as one value, beside its number and id, so that no column can clash with those of a join."""
    return docs.select(row_key().alias("key"), F.col("doc_id").alias("id"), F.struct("*").alias("row"))


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents whose language can be told; null and empty texts and texts without letters go.

    Rows with a null or repeated id are judged by their own text.
    """
    others = F.struct(*[name for name in docs.columns if name not in ("doc_id", "text")]).alias("others")
    found = identify_languages(spark, docs.select("doc_id", "text", others), train_languages(docs), carry=True)
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LANGUAGE_SURE)).select(
        "doc_id", "text", "others.*").select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and all documents without a word.

    Rows that share an id but not a text are different documents. Of rows equal in both, one stays.
    """
    kept = near_duplicates(spark, keyed(docs)).where("kept").select(F.col("doc_id").alias("key")).distinct()
    return whole_rows(docs).join(kept, "key", "left_semi").dropDuplicates(["key", "id"]).select("row.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark of at least ``BENCHMARK_WORDS`` words.

    Null and empty texts stay, and so do other texts under the id of a dropped one.
    """
    found = contaminated(spark, keyed(docs), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    found = found.where(F.col("agreeing") >= BENCHMARK_WORDS).select(F.col("doc_id").alias("key")).distinct()
    return whole_rows(docs).join(found, "key", "left_anti").select("row.*")


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and sample documents so that each source has its share of the words.

    A null source is one of the sources. Rows equal in id and text are drawn alike.
    """
    copies = mix_sources(spark, keyed(docs)).where("copies > 0").groupBy(F.col("doc_id").alias("key")).agg(F.max("copies").alias("copies"))
    return whole_rows(docs).join(copies, "key").select(
        "row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the corpus as a token file and list where each document lies in it.

    Null and empty texts hold only the end id. Rows with a null id come first, and each repeated row is written.
    """
    path = new_work_dir(spark, "corpus-tokens")
    write_token_file(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return token_checksums(spark, path)


STAGES = [
    ("language", known_language),
    ("near-duplicates", one_of_each),
    ("decontamination", without_benchmark),
    ("mixing", mixed),
    ("token-file", tokenized),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of the folder."""
    docs, path = spark.read.parquet(f"{data_dir}/documents.parquet"), new_work_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{path}/{number}-{name}")
        docs = spark.read.parquet(f"{path}/{number}-{name}")
    return docs
