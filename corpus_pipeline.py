"""Prepare a corpus for training: from raw documents to stored token ids.

The documents pass five stages. Each gets the table that the stage before it
wrote, and all but the last return the same columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.contamination import build_index, find_passages
from tillroll.llm.languages import identify_languages, learn_languages
from tillroll.llm.mixing import take_mix
from tillroll.llm.near_duplicates import group_near_duplicates
from tillroll.llm.queries import END_ID, default_tokenizer
from tillroll.llm.stages import settled, stored
from tillroll.llm.token_store import new_store_path, read_documents, write_token_store
from tillroll.sources.paths import work_root

#: Words that a benchmark item needs for its text to count as a passage. Shorter
#: ones, such as the answer "yes", stand in many texts that never saw the benchmark.
LEAST_ITEM_WORDS = 5


def _fresh(docs: DataFrame, name: str) -> str:
    """A column name that ``docs`` doesn't have."""
    while name in docs.columns:
        name += "_"
    return name


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for each row, so that rows with a null or repeated id keep apart, and its column's name.

    A row's number comes from its place in its file, so ``docs`` isn't copied
    unless it was computed.
    """
    number, file, begin = (_fresh(docs, name) for name in ("_row", "_file", "_first"))
    try:
        placed = docs.select("*", F.col("_metadata.file_path").alias(file), F.col("_metadata.row_index").alias(number))
    except AnalysisException:
        return _numbered(stored(docs, "documents"))
    first = F.row_number().over(Window.orderBy(file)) * (1 << 40)  # one row for each file
    files = stored(placed.select(file).distinct().select(file, first.alias(begin)), "document-files")
    return placed.join(files, file).withColumn(number, F.col(begin) + F.col(number)).drop(file, begin), number


def _keep(docs: DataFrame, decide: Callable[[DataFrame], DataFrame], label: str) -> DataFrame:
    """The rows of ``docs`` without those that ``decide`` returns, which gets them with a number as ``doc_id``.

    Only these numbers are stored. As they are few, Spark mostly sends them to
    the documents rather than the documents through a shuffle.
    """
    numbered, number = _numbered(docs)
    dropped = settled(lambda: decide(numbered.select(F.col(number).alias("doc_id"), "text")).select(F.col("doc_id").alias(number)), label)
    return numbered.join(dropped, number, "left_anti").select(*docs.columns)


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in no language: null texts and texts without letters."""
    model = learn_languages(docs)
    return _keep(docs, lambda rows: identify_languages(rows, model).filter(F.size("languages") == 0), "no-language")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates (similarity of 0.8 or more)."""
    copies = F.col("doc_id") != F.col("component_id")
    return _keep(docs, lambda rows: group_near_duplicates(rows, percent=80).filter(copies), "near-duplicates")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item, or a whole item of ``LEAST_ITEM_WORDS`` to nine words."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    leaked = F.exists("matches", lambda m: m["n_words"] >= LEAST_ITEM_WORDS)
    return _keep(docs, lambda rows: find_passages(build_index(rows), items, window=10).filter(leaked), "contaminated")


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return take_mix(docs)


def store_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token ids of all texts to binary files; returns each document's place in them."""
    path = new_store_path(work_root(spark))
    write_token_store(docs, path, default_tokenizer(), END_ID)
    return read_documents(spark, path)


STAGES = [
    ("languages", keep_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("source mix", mix_by_source),
    ("tokens", store_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in a folder that also holds ``benchmark``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
