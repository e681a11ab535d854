"""Queries that run each operator on its full input table with production settings.

A data directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality),
``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html), each as ``<name>.parquet``.
The reference SQL uses the DuckDB dialect and covers the result columns expressible in SQL.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length, sha2

from attemptlake.llm import language, minhash, packing, quality, sharding, warc
from attemptlake.llm.bpe import BpeTokenizer, token_count
from attemptlake.llm.embedding_dedup import near_duplicate_vectors
from attemptlake.llm.licenses import scan_licenses
from attemptlake.llm.ngram_model import score_documents
from attemptlake.operators.parsing import ensure_min_parallelism
from attemptlake.workspace import new_workspace_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SHARDS = 16


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory with all of its columns."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_tokenizer(vocab_file: str, tokenizer_dir: str | None = None) -> BpeTokenizer:
    """Load a tokenizer from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` env var."""
    vocab_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocab_dir:
        raise ValueError(
            f"name the folder that holds {vocab_file}, or set TOKENIZER_DIR"
        )
    return BpeTokenizer(Path(vocab_dir) / vocab_file)


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link vectors with cosine similarity >= 0.95 and pick one representative per cluster."""
    return near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read back each record's metadata."""
    archive_dir = new_workspace_path(spark, "archives")
    warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=0
    )
    return warc.read_archives(spark, archive_dir).select(
        warc.page_id_of("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.page_id_of("refers_to").alias("refers_to"),
        "status",
    )


ARCHIVED_PAGES_SQL = """
with payloads as (
    select page_id, strlen(coalesce(html, '')) as payload_bytes,
           max(page_id) over (partition by coalesce(html, '')) as original
    from pages
)
select page_id, payload_bytes, if(page_id = original, 'response', 'revisit') as record_type,
       nullif(original, page_id) as refers_to
from payloads
"""


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 16 equal-row-count shards, stratified by source.

    The size and checksum are computed from the text after sharding.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    docs_df = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return sharding.assign_shards(docs_df, SHARDS).select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document, with the position and text of each match."""
    return _select_document_results(
        _read_documents(spark, data_dir), scan_licenses("text")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and whether it resembles the trusted documents."""
    docs_df = _read_documents(spark, data_dir)
    model = quality.fit(trusted_documents(spark, data_dir), docs_df)
    return _select_document_results(docs_df, model.assess("text"))


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents labelled as high quality: the quality filter's target distribution."""
    labels_df = read_table(spark, data_dir, "labels")
    return quality.trusted_documents(_read_documents(spark, data_dir), labels_df)


_WORD_SQL = r"'[^\x20\x09-\x0D]+'"

QUALITY_MEASURES_SQL = f"""
with split as (
    select doc_id, coalesce(text, '') as body, regexp_extract_all(body, {_WORD_SQL}) as words,
           [line for line in string_split(body, chr(10)) if regexp_matches(line, {_WORD_SQL})] lines
    from documents
), placed as (
    select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from split
), triples as (
    select doc_id, place, word, lead(word) over onward as second, lead(word, 2) over onward as third
    from placed window onward as (partition by doc_id order by place)
), repeated as (
    select doc_id, place from triples where third is not null
    qualify count(*) over (partition by doc_id, word, second, third) > 1
), covered as (
    select doc_id, count(distinct place) as words_covered
    from (select doc_id, place + unnest([0, 1, 2]) as place from repeated) group by doc_id
)
select doc_id, len(words) as n_words,
       coalesce(list_sum([length(word) for word in words]), 0)::bigint as word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) as n_symbols,
       len(lines) - len(list_distinct(lines)) as n_dup_lines,
       coalesce(words_covered, 0) as n_repeat_words,
       n_words < 50 or 100 * n_repeat_words > 50 * n_words as base_failed
from split left join covered using (doc_id)
"""


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents that share at least 85% of their three-word shingles."""
    config = minhash.SimilarityConfig(shingle_words=3, threshold=0.85)
    return minhash.near_duplicates(_read_documents(spark, data_dir), config)


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of at most 4,096 tokens and return each chunk's position.

    The checksum is computed from the chunk's token ids after packing.
    """
    tokenizer = load_tokenizer(WORD_VOCABULARY, tokenizer_dir)
    examples_df = packing.document_examples(
        _read_documents(spark, data_dir), tokenizer, END_OF_DOCUMENT
    )
    packed_df = packing.pack(packing.split_examples(examples_df))
    return packed_df.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    tokenizer = load_tokenizer(BYTE_VOCABULARY, tokenizer_dir)
    encoded_df = _read_documents(spark, data_dir).select(
        "doc_id", tokenizer.encode("text").alias("ids")
    )
    return encoded_df.select(
        "doc_id",
        token_count("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one fifth of the documents from training."""
    docs_df = _read_documents(spark, data_dir).withColumn(
        "held_out", _fold_index(5) == 0
    )
    model = language.fit(docs_df.filter("not held_out"))
    return _select_document_results(docs_df, model.identify("text"), "held_out")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram language model, holding out one seventh from training."""
    return score_documents(
        _read_documents(spark, data_dir), held_out=_fold_index(7) == 2, order=3
    )


TOKEN_COUNTS_SQL = f"""
select doc_id, len(regexp_extract_all(coalesce(text, ''), {_WORD_SQL})) + 1 as n_tokens
from documents
"""


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(read_table(spark, data_dir, "documents"))


def _select_document_results(
    docs_df: DataFrame, result: Column, *extra_cols: str
) -> DataFrame:
    return docs_df.withColumn("result", result).select(
        "doc_id", *extra_cols, "result.*"
    )


def _fold_index(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
