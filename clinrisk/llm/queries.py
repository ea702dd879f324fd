"""The operators applied to whole tables of a folder, each a function of ``(spark, folder)``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinrisk.llm.decontaminate import find_benchmark_passages
from clinrisk.llm.extraction import extract_text
from clinrisk.llm.lines import drop_shared_lines
from clinrisk.llm.merkle import fold, proof_digest, prove_rows, row_digest
from clinrisk.llm.packing import pack_documents
from clinrisk.llm.passages import repeated_passages
from clinrisk.llm.phrases import collocations
from clinrisk.llm.signature_join import link_similar
from clinrisk.llm.substrings import remove_repeats
from clinrisk.llm.topk import top_k
from clinrisk.llm.toxicity import score_toxicity
from clinrisk.llm.url_filter import filter_urls, host_and_path, matching_rule
from clinrisk.llm.warc import read_warc, write_warc
from clinrisk.sources.store import checkpoint_root


def small_batches(spark: SparkSession) -> None:
    """Let this session's Arrow batches hold 4 MB: ten thousand long texts, the usual size, fill a worker's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many of its words lie in a benchmark passage, and the items found."""
    found = find_benchmark_passages(_table(spark, folder, "documents").select("doc_id", "text"),
                                    _table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


TOXIC_FROM = 0.7


def _held_out(doc_id: str = "doc_id") -> Column:
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def toxicity_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Texts and labels that a model may learn from: about two thirds of the labelled documents."""
    labels = _table(spark, folder, "labels").where(~_held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return _table(spark, folder, "documents").select("doc_id", "text").join(labels, "doc_id").select("text", "toxic")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its likelihood of being toxic, and whether that reaches 0.7."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", F.coalesce(_held_out(), F.lit(False)).alias("held_out"))
    scored = score_toxicity(docs, toxicity_labels(spark, folder))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the group it belongs to by links of at least 85 % common 4-word shingles."""
    return link_similar(_table(spark, folder, "documents"), words=4, percent=85)


def tokenizer_path() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Per piece of a document: its place in a training sequence and a checksum of its tokens."""
    pieces = pack_documents(_table(spark, folder, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to web archives and read back: size and digest of each, and which repeat another."""
    archive = f"{checkpoint_root(spark)}/warc/{uuid.uuid4().hex}"
    records = read_warc(write_warc(_table(spark, folder, "pages"), archive))

    def page(name: str) -> Column:
        return F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).cast("long")

    records = records.select(page("record_id").alias("page_id"), "record_type", F.octet_length("payload").cast("long").alias("payload_bytes"),
                             F.sha2("payload", 256).alias("payload_digest"),
                             F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to")).checkpoint()
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    whole = records.where("record_type = 'response'").select(columns)
    repeats = records.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to")
    source = whole.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    return whole.union(repeats.join(source, "refers_to").select(columns))


ALLOWED = ["com/", "www.example.com/en/"]
BLOCKED = ["example.com/en/", "net/es/", "net/fr/"]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: whether its URL is allowed, by rule or else by trees that learned from URLs with a rule."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    rule = matching_rule(*host_and_path(F.col("url")), [*ALLOWED, *BLOCKED])
    labelled = pages.select("url", rule.alias("rule")).where("rule is not null").select(
        "url", F.col("rule").isin(BLOCKED).cast("int").alias("blocked"))
    return filter_urls(pages, labelled, ALLOWED, BLOCKED).select("page_id", "host", "path", "rule", "verdict")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = _table(spark, folder, "embeddings")
    return top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)


def passages_in_earlier_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has too, word for word or nearly so."""
    return repeated_passages(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = extract_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much of it repeats 200 bytes found elsewhere, and a digest of the rest."""
    kept = remove_repeats(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       F.coalesce(F.array_size("spans"), F.lit(0)).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def texts_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many of them an earlier document has too, and a digest of the rest."""
    index = f"{checkpoint_root(spark)}/lines/{uuid.uuid4().hex}"
    kept = drop_shared_lines(_table(spark, folder, "documents").select("doc_id", "text"), index)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def proven_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its leaf, its way to the root of a Merkle tree over all of them, and whether a copy still fits it.

    The copies of a third of the documents are tampered with: their capitals A-Z are made small.
    """
    docs = _table(spark, folder, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    small = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.translate("text", UPPER, LOWER)).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "lang", row_digest(*fields, F.col("text")).alias("leaf"),
                         row_digest(*fields, small).alias("copy"))
    proven = prove_rows(leaves, "leaf", group="lang", order="doc_id")
    proven = proven.select("doc_id", "leaf", "root", fold(F.col("leaf"), F.col("proof"))["group_root"].alias("subroot"),
                           proof_digest(F.col("proof")).alias("proof_sha256"), fold(F.col("copy"), F.col("proof"))["root"].alias("folded_root"))
    return proven.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def phrases_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of every language that hold together most."""
    return collocations(_table(spark, folder, "documents"))
