"""The corpus operators applied to stored tables.

Every function takes the session and the folder of the tables, reads whole
tables and returns one row for each of their rows unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.llm import (
    bpe, collocations, decontaminate, fill_middle, line_dedup, page_text, personal_data, quality, sharding, simhash,
    toxicity, warc, winnowing,
)
from billfold.llm.frames import saved, sized, text_or_empty
from billfold.session import run_dir

SHARDS = 40
SHUFFLE_SEED = 20260101
#: Scores from which a document counts as toxic, and as good.
TOXIC_FROM = 0.5
GOOD_FROM = 0.7
#: Labels (two numbers each) sent to every executor at most; more are joined by a shuffle.
LABELS_SENT = 1_000_000
VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def shard_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document goes when the corpus is shuffled into shards of equal row counts."""
    text = text_or_empty()
    sizes = _table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    placed = sharding.shuffle_into_shards(sizes, SHARDS, SHUFFLE_SEED, "doc_id", "text_crc32", "size")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "row_no",
    )


def _labelled(spark: SparkSession, tables_dir: str, label: str, taught: Column) -> DataFrame:
    """(text, label) of the documents that ``taught`` selects by doc_id and that have a label.

    Repeated labels of a document count as one, the larger.
    """
    labels = _table(spark, tables_dir, "labels").where(taught).groupBy("doc_id").agg(F.max(label).alias("label"))
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return documents.join(sized(saved(labels.dropna()), LABELS_SENT), "doc_id").select("text", "label")


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic each document is; a fifth of the labels is held out and never learnt from."""
    model = toxicity.fit(_labelled(spark, tables_dir, "toxic", _fold(5) != 0))
    scored = toxicity.score(_table(spark, tables_dir, "documents").select("doc_id", "text"), model)
    return scored.select(
        "doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def quality_model(spark: SparkSession, tables_dir: str) -> quality.Model:
    """A quality model of the stored documents; a quarter of the labels is held out and never learnt from."""
    labelled = _labelled(spark, tables_dir, "quality", _fold(4) != 2)
    return quality.fit(labelled, _table(spark, tables_dir, "documents").select("text"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good the text of each document is."""
    model = quality_model(spark, tables_dir)
    scored = quality.score(_table(spark, tables_dir, "documents").select("doc_id", "text"), model)
    return scored.select(
        "doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= GOOD_FROM).cast("int").alias("predicted"),
    )


def fingerprint_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how much of each survives an edit of its last third."""
    return winnowing.fingerprint_drift(_table(spark, tables_dir, "documents"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    pages = page_text.extract_main_text(_table(spark, tables_dir, "pages"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of what the ids decode to.

    The vocabulary lies in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    coded = bpe.encode(_table(spark, tables_dir, "documents").select("doc_id", "text"), f"{folder}/{VOCABULARY}")
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    spans = F.col("personal_data")

    def listed(some):
        return F.array_join(F.transform(some, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of(*kinds):
        return F.filter(spans, lambda s: s.kind.isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.BASE_KINDS),
        F.sha2(listed(of(*personal_data.BASE_KINDS)), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document, by four-word shingles and at most four differing bits."""
    classes = simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)
    return classes.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that an earlier document or line holds."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(documents)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every place where a document holds a benchmark question, one row a document, question and place."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return decontaminate.find_benchmark(documents, _table(spark, tables_dir, "benchmark")).drop("row")


def fill_in_middle_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is cut for fill-in-the-middle training, with digests of the result and of the text rebuilt from it."""
    cut = fill_middle.fill_in_middle(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def phrases_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of every language whose words belong together most."""
    return collocations.mine_phrases(_table(spark, tables_dir, "documents"), least=100, top=2000)


def archived_pages(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """What web archives written from all pages hold, read back from them.

    Archives and index stay in ``folder``, by default a fresh one under the checkpoint folder.
    """
    folder = folder or run_dir(spark, "archives")
    warc.write_archives(_table(spark, tables_dir, "pages"), folder)
    records = warc.read_records(warc.read_index(spark, folder))
    whole = F.col("type") == "response"
    return records.select(
        F.col("id").alias("page_id"),
        F.when(whole, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(whole, F.sha1("payload")).otherwise(F.col("digest")).alias("payload_digest"),
        F.col("type").alias("record_type"),
        "refers_to",
    )
