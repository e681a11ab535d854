"""Operators that write, number or persist rows return the same result after task retries."""

import random

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from attemptlake.llm import minhash, ngram_model, packing, warc
from attemptlake.workspace import new_workspace_path
from tests.llm.support import documents, random_text
from tests.support.compare import assert_rows


def archived(docs):
    archive_dir = new_workspace_path(docs.sparkSession, "archives")
    warc.write_archives(
        docs.selectExpr("doc_id page_id", "'' url", "text html"), archive_dir
    )
    return warc.read_archives(docs.sparkSession, archive_dir).drop("file", "offset")


def packed(docs):
    size_exprs = ["0L start", "bigint(length(text)) length", "0L loss_tokens"]
    return packing.pack(docs.selectExpr("doc_id", *size_exprs), pool_size=32)


def scored(docs):
    return ngram_model.score_documents(
        docs, col("doc_id") < 10, order=2, max_iterations=1
    )


@pytest.mark.parametrize(
    "operator", [archived, packed, scored, minhash.near_duplicates]
)
def test_result_is_unchanged_when_input_tasks_are_retried(spark, operator):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch[: len(batch) // 2]
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("machine lost")
            yield batch[len(batch) // 2 :]

    rng = random.Random(0)
    docs = documents(spark, [random_text(rng, 40) for _ in range(50)] * 2).coalesce(2)
    assert_rows(
        operator(docs.mapInArrow(fail_first_attempt, docs.schema)),
        operator(docs).collect(),
    )
