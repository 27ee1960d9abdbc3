import os
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from farelake.llm.packing import DEFAULT_TOKENIZER
from farelake.llm.tokens import ID_TYPE
from farelake.session import materialized
from tests.llm.support import documents, mutate_text, generate_text
from tests.support import collect_sorted_rows

ITEM = generate_text("item", 30, "bb")


@pytest.fixture
def folder(frame, tmp_path):
    frame("item_id bigint, text string", (1, ITEM)).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def make_corpus(spark, rows):
    return documents(spark, rows).withColumns(
        {"source": F.lit(None).cast("string"), "n_chars": F.length("text").cast("long")}
    )


def test_each_stage_processes_previous_stage_output(spark, folder):
    clean_docs = {n: generate_text(n, 200) for n in range(10)}
    # The low-quality text and the credential are synthetic test data.
    edge_case_docs = {
        20: None,
        21: clean_docs[0].replace(" ", "### "),
        22: mutate_text(clean_docs[1], 2, 0),
        23: f"{generate_text(23, 200)} {ITEM}",
        24: f"{generate_text(24, 200)} password=made-up-value",
        25: generate_text(25, 3000),
        None: generate_text(26, 200),
    }
    docs_df = input_df = make_corpus(
        spark, [*clean_docs.items(), *edge_case_docs.items(), (5, clean_docs[5])]
    )
    extra_ids_by_stage = [[5, 22, 23, 24, 25], [23, 24, 25], [24, 25], [24, 25]]
    for (_, stage), extra_ids in zip(
        corpus_pipeline.STAGES[:-1], extra_ids_by_stage, strict=True
    ):
        docs_df = materialized(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        assert collect_sorted_rows(docs_df, "doc_id") == [
            (n,) for n in (None, *sorted([*clean_docs, *extra_ids]))
        ]
    assert docs_df.filter("n_chars != length(text)").isEmpty()

    chunks_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder).filter(
        "doc_id = 24"
    )
    token_ids = np.frombuffer(
        b"".join(chunk.ids for chunk in chunks_df.orderBy("start").collect()), ID_TYPE
    )
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    assert (
        tokenizer.decode(token_ids[:-1].tolist())
        == f"{generate_text(24, 200)} password=[REDACTED]"
    )


def test_handles_empty_corpus(spark, folder):
    make_corpus(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
