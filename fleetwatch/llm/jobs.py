"""One ``(spark, data_dir)`` function per job over the training-data tables under ``data_dir``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.llm.decontamination import find_benchmark_words, hit_words, is_contaminated
from fleetwatch.llm.jaccard_join import similar_documents
from fleetwatch.llm.language_id import identify_language
from fleetwatch.llm.line_dedup import without_repeated_lines
from fleetwatch.llm.mixing import mix_sources
from fleetwatch.llm.phrases import collocations
from fleetwatch.llm.secret_ledger import BASE_KINDS, SecretLedger, span_list
from fleetwatch.llm.substring_dedup import without_repeated_strings
from fleetwatch.llm.token_files import index_tokens, read_tokens, write_tokens
from fleetwatch.llm.url_filter import ALLOW, BLOCK, UrlRule, judge_urls
from fleetwatch.llm.vector_join import near_vectors
from fleetwatch.llm.warc import read_warc, write_warc
from fleetwatch.session import new_run_dir
from fleetwatch.sources.tables import read_table


URL_RULES = [
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
]


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC records, storing repeated contents once, and read the archives back."""
    archives = write_warc(read_table(spark, data_dir, "pages"), new_run_dir(spark, "warc"))
    return read_warc(archives, payload=False).select(
        F.expr("cast(nullif(record_id, '') as bigint)").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"),
        "target_uri",
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by URL rules, else by its host's trust in the link graph."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2, 3 in turn, takes from each document."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words and items it shares with the benchmark in windows of 13 words."""
    found = find_benchmark_words(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        hit_words().alias("n_hit"),
        F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "found.items"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def deduplicated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier document has."""
    return without_repeated_strings(read_table(spark, data_dir, "documents")).drop("kept")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier line of the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings that links of cosine 0.95 or more hold together."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their shingles of 4 words."""
    return similar_documents(read_table(spark, data_dir, "documents"), length=4, percent=85)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled documents outside a fifth held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labelled = docs.where(~held_out)
    found = identify_language(docs.select("doc_id", "text", held_out.alias("held_out")), labelled, keep=["doc_id", "held_out"])
    return found.select("doc_id", "held_out", "lang_pred", "score")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, found through a ledger of scanned contents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = SecretLedger(spark, new_run_dir(spark, "secret-ledger")).scan(docs, "doc_id", "text")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
    )


def token_digests(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token ids, read the files back, and digest what they hold.

    ``tokenizer`` is a tokenizer file; by default the lower-casing word tokenizer in the folder ``TOKENIZER_DIR``.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_tokens(read_table(spark, data_dir, "documents"), new_run_dir(spark, "token-ids"), tokenizer, end_id=2, by_word=True)
    return read_tokens(index_tokens(files)).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations(read_table(spark, data_dir, "documents"))
