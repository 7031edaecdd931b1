"""The text operators over a folder of tables, one row per document or query.

Each function takes the session and the folder that holds the Parquet tables
``documents``, ``benchmark`` and ``embeddings``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.contamination import build_index, covered_words, find_passages
from tillroll.llm.languages import identify_languages, learn_languages
from tillroll.llm.lexical_search import index_words, rank_documents
from tillroll.llm.licence_texts import NOTICES, PHRASES
from tillroll.llm.licences import scan_licences
from tillroll.llm.mixing import mix_sources
from tillroll.llm.near_duplicates import group_near_duplicates
from tillroll.llm.pitman_yor import score_texts
from tillroll.llm.repeated_text import remove_repeated_text
from tillroll.llm.sharding import shard_documents
from tillroll.llm.token_store import new_store_path, read_documents, write_token_store
from tillroll.llm.vector_search import top_k
from tillroll.llm.whitening import fit_whitening, whiten
from tillroll.sources.paths import work_root

#: Id that ends each document in stored tokens.
END_ID = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A fixed, even split of the documents by their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _joined(values: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(values)), ",")


def default_tokenizer() -> str:
    """Definition of the lower-case word vocabulary in the folder ``TOKENIZER_DIR``."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def licence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of each document; ``score`` is the best coverage of a notice, 1 for a phrase."""
    found = scan_licences(_table(spark, folder, "documents"), NOTICES, PHRASES)
    starts = F.transform("mentions", lambda m: m["start"])
    base, notices = (F.transform(c, lambda m: m["label"]) for c in ("mentions", "notices"))
    best = F.array_max(F.transform("notices", lambda n: F.least(n["coverage"], F.lit(1.0))))
    return found.select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        _joined(base).alias("base_labels"),
        _joined(F.concat(base, notices)).alias("labels"),
        F.when(F.size("mentions") > 0, 1.0).otherwise(F.coalesce(best, F.lit(0.0))).alias("score"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near duplicates of each document, linked from a similarity of 0.85; the smallest id is kept."""
    groups = group_near_duplicates(_table(spark, folder, "documents"), percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to binary files and report on each document from these files."""
    path = new_store_path(work_root(spark))
    write_token_store(_table(spark, folder, "documents"), path, default_tokenizer(), END_ID)
    return read_documents(spark, path)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of each document, learned from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    found = identify_languages(docs, learn_languages(docs.filter(~held_out)))
    main = F.get("languages", F.lit(0))
    return found.select("doc_id", held_out.alias("held_out"), F.coalesce(main["lang"], F.lit("und")).alias("lang_pred"), F.coalesce(main["share"], F.lit(0.0)).alias("score"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document inside passages of ten words from the benchmark, and the items they come from."""
    found = find_passages(build_index(_table(spark, folder, "documents")), _table(spark, folder, "benchmark"), window=10)
    items = F.filter(F.array_distinct(F.transform("matches", lambda m: m["item_id"])), lambda i: i.isNotNull())
    counted = found.select("doc_id", "n_words", covered_words(F.col("matches")).alias("n_hit"), F.array_sort(items).alias("_items"))
    digest = F.sha2(F.array_join("_items", ",").cast("binary"), 256)
    return counted.select("doc_id", "n_words", "n_hit", F.size("_items").cast("long").alias("n_items"), digest.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def _whole_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors without null or non-finite components."""
    finite = ~F.exists("embedding", lambda x: F.isnan(x) | (F.abs(x) == float("inf")))
    return _table(spark, folder, "embeddings").filter(F.coalesce(finite, F.lit(False)))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best inner products of every hundredth vector with all others, in steps of 1/1024."""
    steps = F.transform("embedding", lambda x: F.floor(1024 * x.cast("double")))
    vectors = _whole_vectors(spark, folder).select(F.col("vec_id").cast("long").alias("id"), steps.alias("vector"))
    found = top_k(vectors, F.col("id") % 100 == 0, k=10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def text_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that occur elsewhere too."""
    cut = remove_repeated_text(_table(spark, folder, "documents"), length=400)
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from each document."""
    mix = mix_sources(_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of each document by a model of nine tenths of them, and by smoothed word counts."""
    scores = score_texts(_table(spark, folder, "documents"), "crc32(cast(cast(doc_id AS string) AS binary)) % 10 <> 0")
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", F.col("word_score").alias("base_score"), "score", "perplexity")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of each vector, in steps of 1/64, one row for each component."""
    steps = F.transform("embedding", lambda x: F.try_add(F.floor(64 * x.cast("double")), F.lit(1_000_000)))
    vectors = _whole_vectors(spark, folder).select(F.col("vec_id").alias("id"), steps.alias("vector"))
    fit, identity_error = fit_whitening(vectors, components=16)
    if fit is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.array(*(F.lit(float(v / fit.total_variance)) for v in fit.variances))
    rows = whiten(vectors, fit).select("id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        F.col("id").alias("vec_id"),
        (F.col("place") + 1).alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(identity_error).alias("identity_error"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in 40 shards of nearly equal bytes and similar metadata."""
    placed = shard_documents(_table(spark, folder, "documents"), shards=40)
    fixed = (F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard"))
    return placed.select("doc_id", "size", "text_crc32", fixed[0], "shard", "slot", fixed[1])


def documents_by_item(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents whose words match each benchmark item best."""
    return rank_documents(index_words(_table(spark, folder, "documents")), _table(spark, folder, "benchmark"), k=10)
