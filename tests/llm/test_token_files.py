"""Tests for Elias-Fano encoding, the optimized text encoder, and token file round trips."""

import math
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from millrace.llm import elias_fano
from millrace.llm.token_files import read_tokens, write_tokens
from millrace.llm.tokenizing import TextEncoder
from tests.llm import plain
from tests.support import assert_rows

TEXT_FRAGMENTS = [
    *"ab'sé1.😀日 \n\t\r\x0b\x1c\x00\x85\xa0\u1680\u2003\u2028\u3000",
    "  ",
    " ",
    "\n\n",
    "'re",
    "<|endoftext|>",
    " the",
]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**64 - 1)) | st.lists(st.integers(0, 50), max_size=700),
    st.randoms(),
)
def test_elias_fano_select_supports_random_access(values, rng):
    values, indices = sorted(values), rng.sample(range(len(values)), len(values))
    sequence = elias_fano.EliasFano(
        b"odd" + elias_fano.encode(np.array(values, np.uint64)), 3
    )
    assert sequence.select(np.array(indices, np.int64)).tolist() == [
        values[index] for index in indices
    ]
    with pytest.raises(IndexError):
        sequence.select(np.array([len(values)]))


def test_encoded_boundaries_use_near_optimal_space():
    boundaries = np.cumsum(
        np.random.default_rng(0).lognormal(6, 1.5, 100_000).astype(np.uint64)
    )
    encoded = elias_fano.encode(boundaries)
    assert (
        8 * len(encoded) / len(boundaries)
        < math.log2(boundaries[-1] / len(boundaries)) + 2.5
    )
    assert (
        elias_fano.EliasFano(encoded).select(np.arange(len(boundaries))) == boundaries
    ).all()
    with pytest.raises(ValueError, match="non-decreasing"):
        elias_fano.encode(boundaries[::-1])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_text_encoder_matches_reference_tokenizer(name):
    tokenizer_json = Path(plain.tokenizer_path(name)).read_text()
    encoder = TextEncoder(tokenizer_json, memo_bytes=5000)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, max_examples=400)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
            | st.text(),
            max_size=6,
        )
    )
    def assert_token_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
        ] == expected

    assert_token_ids_match()


@pytest.mark.parametrize("end_id", [2, 70_000], ids=["16 bits", "32 bits"])
def test_edge_case_docs_round_trip_in_order_across_shards(spark, tmp_path, end_id):
    rows = [
        *plain.EDGE_CASE_DOCS,
        *((3 * i, " ".join(plain.prose(i, i)), "") for i in range(80)),
    ]
    rows.append((100, " ".join(plain.prose("long", 60_000)), ""))
    docs_df = plain.with_conflicting_columns(plain.create_dataframe(spark, rows))
    manifest = sorted(
        write_tokens(
            docs_df, str(tmp_path), plain.tokenizer_path(), end_id, shard_tokens=2000
        ).collect()
    )
    tokens_df = read_tokens(spark, str(tmp_path))
    expected = [
        (row[0], [*ids, end_id])
        for row, ids in zip(rows, plain.token_ids(row[1] for row in rows))
    ]
    assert_rows(tokens_df.select("doc_id", "ids"), expected)
    sorted_rows = sorted(tokens_df.collect(), key=lambda row: row.start)
    assert [row.doc_id for row in sorted_rows] == [
        *sorted(row[0] for row in rows if row[0] is not None),
        None,
    ]
    assert [row.start for row in sorted_rows[1:]] == list(
        accumulate(row.n_tokens for row in sorted_rows[:-1])
    )
    token_bytes = b"".join(
        next(tmp_path.glob(f"*/{shard.name}.ids")).read_bytes() for shard in manifest
    )
    assert len(manifest) > 2
    assert np.frombuffer(token_bytes, "<u2" if end_id == 2 else "<u4").tolist() == [
        token_id for row in sorted_rows for token_id in row.ids
    ]


def test_single_shard_spans_full_id_range_and_empty_table_overwrites_it(
    spark, tmp_path
):
    for doc_ids in ([-(2**63), *range(5000), 2**63 - 1], [None], []):
        write_tokens(
            plain.create_dataframe(spark, [(doc_id, "", "") for doc_id in doc_ids]),
            str(tmp_path),
            plain.tokenizer_path(),
            2,
        )
        expected = [
            (doc_id, start, 1, b"\2\0\0\0") for start, doc_id in enumerate(doc_ids)
        ]
        assert_rows(read_tokens(spark, str(tmp_path), packed=True), expected)
