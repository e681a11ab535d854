"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last are filters that preserve the input schema, including any extra columns. ``sf_dir`` is
the data directory, from which the quality stage loads its trusted documents. Empty input produces
empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from attemptlake.llm import language, minhash, packing, quality, queries
from attemptlake.session import build_session
from attemptlake.workspace import new_workspace_path


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on the labeled documents and drop low-confidence documents.

    Texts that are null, contain no letters or use an unknown script are dropped. A missing label
    does not cause a document to be dropped.
    """
    return language.filter_by_language_score(docs, language.fit(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive, or dissimilar to the trusted set."""
    return quality.filter_by_quality(
        docs, quality.fit(queries.trusted_documents(spark, sf_dir), docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the lowest id in each cluster.

    Identical rows collapse to one. Texts with no words are not considered duplicates of each other.
    """
    return minhash.drop_near_duplicates(
        docs, minhash.SimilarityConfig(shingle_words=5, threshold=0.8)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's token ids and position in a sequence.

    A null text yields only the end-of-document token. Use ``packing.assemble_sequences`` to build
    padded sequences from the chunks.
    """
    tokenizer = queries.load_tokenizer(queries.WORD_VOCABULARY)
    examples_df = packing.document_examples(docs, tokenizer, queries.END_OF_DOCUMENT)
    return packing.pack(packing.split_examples(examples_df))


STAGES = [
    ("language_id", identify_languages),
    ("quality_rules", filter_quality),
    ("minhash_dedup", drop_near_duplicates),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to the shared directory."""
    work_dir = new_workspace_path(spark, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{work_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{work_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline on a data folder, and write its padded sequences as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data", help="the folder that holds documents and labels")
    parser.add_argument("out", help="a new folder to write to")
    parser.add_argument(
        "--pad-id", type=int, default=0, help="the token that fills a sequence up"
    )
    args = parser.parse_args()
    packing.assemble_sequences(
        run(build_session(), args.data), args.pad_id
    ).write.parquet(args.out)


if __name__ == "__main__":
    main()
