import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farelake.llm.packing import (
    DEFAULT_TOKENIZER,
    PackingConfig,
    assemble_sequences,
    assign_to_sequences,
    pack_documents,
)
from farelake.llm.tokens import ID_TYPE, TextEncoder
from tests.llm.support import documents, generate_text
from tests.support import collect_sorted_rows

PIECES = [
    " ",
    "  ",
    "\n",
    "\xa0",
    "\u2003",
    "\x85",
    "\x1c",
    "'s",
    "é",
    "名",
    "7",
    "!",
    "a",
    "<",
]
TEXTS = st.lists(st.sampled_from([*PIECES, "<|endoftext|>"]), max_size=10).map("".join)


def definition(filename=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    return TextEncoder(definition(request.param)), Tokenizer.from_str(
        definition(request.param)
    )


@settings(deadline=None, database=None, max_examples=400)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
@example(texts=["ends in white space\n\n", "", "word"])
def test_per_word_encoding_matches_full_text_tokenization(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in encoder.encode(pa.array(texts))
    ] == expected


def test_assigns_each_chunk_to_lowest_cost_sequence_with_capacity():
    config = PackingConfig(capacity=100, quadratic=0.5)
    rng = random.Random(0)
    lengths = [rng.randint(1, 260) for _ in range(300)]
    sequences = {sequence_id: [] for sequence_id in range(-(-sum(lengths) // 100))}
    for chunk in assign_to_sequences(lengths, config):
        candidates = [
            sequence
            for sequence in sequences.values()
            if sum(sequence) + chunk.length <= 100
        ]
        costs = [sum(map(config.cost, sequence)) for sequence in candidates]
        sequence = sequences.setdefault(chunk.sequence, [])
        assert sum(map(config.cost, sequence)) == min(costs, default=0)
        assert chunk.offset == sum(sequence)
        sequence.append(chunk.length)
    assert (
        sum(map(sum, sequences.values())) == sum(lengths) > 0.98 * 100 * len(sequences)
    )


def test_selects_sequence_by_cost_not_length():
    def get_last_chunk_sequence(quadratic):
        return list(
            assign_to_sequences([10, 6, 5, 1], PackingConfig(16, quadratic=quadratic))
        )[-1].sequence

    assert (get_last_chunk_sequence(0), get_last_chunk_sequence(1)) == (0, 1)


def test_packs_every_token_exactly_once(spark):
    corpus = {n: generate_text(n, n * 7 % 400) for n in range(150)}
    corpus |= {200: None, 201: generate_text(1, 40_000), 202: corpus[9], None: "no id"}
    rows = [*corpus.items(), (9, corpus[9])]
    chunks_df = pack_documents(documents(spark, rows), pool_bytes=100_000)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(chunks_df, pad_id=9).collect()
    }

    tokens_by_doc = defaultdict(list)
    for chunk in chunks_df.orderBy("start").collect():
        assert chunk.start == len(tokens_by_doc[chunk.doc_id])
        token_ids = np.frombuffer(sequences[chunk.sequence_id].ids, ID_TYPE)
        tokens_by_doc[chunk.doc_id] += token_ids[
            chunk.offset : chunk.offset + chunk.length
        ].tolist()
    tokenizer = Tokenizer.from_str(definition())
    assert tokens_by_doc == {
        n: [*tokenizer.encode(text or "").ids, 0] for n, text in corpus.items()
    }
    assert dict(chunks_df.select("doc_id", "doc_tokens").collect()) == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert max(len(row.ids) for row in sequences.values()) == 1024 * ID_TYPE.itemsize
    assert sum(row.padding for row in sequences.values()) < 0.03 * 1024 * len(sequences)
    repacked_df = pack_documents(
        documents(spark, rows).repartition(5), pool_bytes=100_000
    )
    assert collect_sorted_rows(repacked_df) == collect_sorted_rows(chunks_df)


@pytest.mark.parametrize(("text", "padding"), [("a b c", 0), ("a b", 1021)])
def test_pads_sequence_unless_length_is_power_of_two(spark, text, padding):
    chunks_df = pack_documents(documents(spark, [(1, text)]))
    (sequence,) = assemble_sequences(chunks_df, pad_id=9).collect()
    assert sequence.padding == sum(np.frombuffer(sequence.ids, ID_TYPE) == 9) == padding


def test_handles_empty_input(spark):
    assert pack_documents(documents(spark, [])).isEmpty()
