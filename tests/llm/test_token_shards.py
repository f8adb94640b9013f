"""Test the token shard permutation, byte-pair encoder and write/read round trip."""

import hashlib
import struct
import zlib
from collections import Counter
from dataclasses import replace
from itertools import pairwise
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from pricemend.llm import queries, token_shards
from pricemend.llm.byte_pairs import BytePairEncoder
from pricemend.llm.permutation import FeistelPermutation
from pricemend.llm.queries import BYTE_PAIR_VOCABULARY
from pricemend.llm.token_shards import (
    ShardSettings,
    open_shards,
    read_index,
    write_shards,
)
from pricemend.llm.vocabularies import read_ranks, vocabulary_file
from pricemend.llm.words import mix64
from tests.llm.corpora import (
    make_documents,
    edge_case_rows,
    random_text,
    read_table_rows,
)

SMALL_SETTINGS = ShardSettings(
    sequence_length=64, sequences_per_shard=500, docs_per_pack=20, waves=2
)
ROWS = [*edge_case_rows(), *((n, random_text(n, n), "web") for n in range(10, 70))]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(vocabulary_file(BYTE_PAIR_VOCABULARY))


@pytest.fixture(scope="module")
def encoder(ranks):
    return BytePairEncoder(ranks)


@pytest.fixture(scope="module")
def root(spark, ranks, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("shards") / "a folder")
    write_shards(make_documents(spark, ROWS), output_dir, ranks, SMALL_SETTINGS)
    return output_dir


@settings(deadline=None)
@given(st.integers(0, 3000), st.text("abc"))
def test_permutation_is_bijective_and_round_trips(size, key):
    permutation = FeistelPermutation(size, key)
    slots = permutation.apply(np.arange(size))
    assert sorted(slots) == permutation.invert(slots).tolist() == list(range(size))


def test_permutation_decorrelates_adjacent_indices_and_depends_on_key():
    slots_a, slots_b = (
        FeistelPermutation(10_000, key).apply(np.arange(10_000)) for key in "ab"
    )
    for baseline in (np.arange(10_000), np.roll(slots_a, 1), slots_b):
        assert abs(np.corrcoef(slots_a, baseline)[0, 1]) < 0.04
    with pytest.raises(ValueError, match="can be permuted"):
        FeistelPermutation(5, "a").apply([5])


@settings(deadline=None, max_examples=300)
@given(st.lists(st.none() | st.text("   \n\t  \x85\x1c\x01\x02'sta1.é漢“"), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    tokens, bounds = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        [*encoder.encoding.encode_ordinary(text or ""), encoder.end] for text in texts
    ]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(tokens, bounds[1:-1])
    ] == expected


def test_every_row_decodes_from_shards_at_indexed_offset(spark, root, encoder):
    shards = open_shards(spark, root)
    index = read_index(spark, root).orderBy("slot").collect()
    records = list(shards.read())
    assert shards.n_shards > 2 and [row.slot for row in index] == list(
        range(len(records))
    )
    assert [row.crc32 for row in index] == [zlib.crc32(record) for record in records]
    sequence_ids = FeistelPermutation(len(records), SMALL_SETTINGS.key).invert(
        np.arange(len(records))
    )
    assert [row.sequence for row in index] == sequence_ids.tolist()

    stream, doc_id_by_offset = [], {}
    for row in sorted(index, key=lambda row: row.sequence):
        doc_id_by_offset |= {
            len(stream) + start: doc_id
            for doc_id, start in zip(row.doc_ids, row.doc_starts)
        }
        stream += records[row.slot][: row.n_tokens].tolist()
    tokens_by_offset = {
        start: stream[start : stream.index(shards.end_token, start)]
        for start in doc_id_by_offset
    }
    assert sum(len(tokens) + 1 for tokens in tokens_by_offset.values()) == len(stream)
    decoded = [
        (doc_id_by_offset[start], encoder.encoding.decode(tokens))
        for start, tokens in tokens_by_offset.items()
    ]
    assert Counter(decoded) == Counter((doc_id, text or "") for doc_id, text, _ in ROWS)


def reference_feistel_permute(index, size, key):
    """Permute a single integer using a Feistel network with cycle-walking."""
    base = next(2**bits for bits in range(1, 33) if 4**bits >= size)
    while True:
        left, right = divmod(index, base)
        for subkey in struct.unpack("<8Q", hashlib.shake_256(key.encode()).digest(64)):
            round_output = int(
                mix64(np.array([(right + subkey) % 2**64], np.uint64))[0]
            )
            left, right = right, left ^ round_output % base
        if (index := right * base + left) < size:
            return index


def test_query_writes_every_document_once_in_reference_feistel_order(
    spark, small_dir, encoder
):
    index, stream = (
        queries.training_shards(spark, small_dir).orderBy("sequence").collect(),
        [],
    )
    assert [row.slot for row in index] == [
        reference_feistel_permute(n, len(index), ShardSettings().key)
        for n in range(len(index))
    ]
    for row in index:
        path = f"{urlparse(row.folder).path}/shard-{row.shard:06d}.bin"
        stream += np.fromfile(
            path, encoder.dtype, row.n_tokens, offset=row.byte_offset
        ).tolist()
    end_offsets = [
        offset for offset, token in enumerate(stream) if token == encoder.end
    ]
    decoded = [
        encoder.encoding.decode(stream[prev_end + 1 : end])
        for prev_end, end in pairwise([-1, *end_offsets])
    ]
    assert sorted(decoded) == sorted(
        row["text"] for row in read_table_rows(small_dir, "documents")
    )


def test_reading_resumes_at_any_slot(spark, root):
    shards = open_shards(spark, root)
    all_records = [record.tobytes() for record in shards.read()]
    for slot in (1, 499, 500, 777, len(all_records), len(all_records) + 9):
        assert [record.tobytes() for record in shards.read(slot)] == all_records[slot:]


def test_output_is_independent_of_row_order_partitioning_chunks_and_waves(
    spark, root, ranks, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_shards, "_CHUNK_BYTES", 500)
    monkeypatch.setattr(token_shards, "_PACKS_PER_GROUP", 2)
    rerun_shards = write_shards(
        make_documents(spark, ROWS[::-1]).repartition(5),
        str(tmp_path),
        ranks,
        replace(SMALL_SETTINGS, waves=1),
    )
    assert np.array_equal(
        list(rerun_shards.read()), list(open_shards(spark, root).read())
    )


def test_heavily_duplicated_rows_are_preserved_and_spread_across_packs(
    spark, ranks, tmp_path
):
    rows = [*[(None, "same")] * 205, *[(1, "same")] * 30, (None, "other"), (2, "alone")]
    write_shards(
        make_documents(spark, rows),
        str(tmp_path),
        ranks,
        replace(SMALL_SETTINGS, sequence_length=1024),
    )
    packs = [row.doc_ids for row in read_index(spark, str(tmp_path)).collect()]
    assert (
        Counter(sum(packs, [])) == {None: 206, 1: 30, 2: 1}
        and max(map(len, packs)) < 120
    )


def test_phases_are_read_in_order_and_each_is_shuffled(spark, ranks, tmp_path):
    rows = [(None, "no id, so no phase"), *((n, random_text(n, 40)) for n in range(90))]
    write_shards(
        make_documents(spark, rows),
        str(tmp_path),
        ranks,
        SMALL_SETTINGS,
        phase=col("doc_id") % 3 * 2,
    )
    bounds, index = open_shards(spark, str(tmp_path)).phase_bounds, read_index(
        spark, str(tmp_path)
    )
    index = index.orderBy("slot").collect()
    assert len(bounds) == 6 and [row.slot for row in index] == list(range(bounds[-1]))
    for phase, (start, end) in enumerate(pairwise(bounds)):
        expected_ids = {doc_id for doc_id, _ in rows if (doc_id or 0) % 3 * 2 == phase}
        sequence_ids = [row.sequence for row in index[start:end]]
        assert {
            doc_id for row in index[start:end] for doc_id in row.doc_ids
        } == expected_ids
        assert sorted(sequence_ids) == list(range(start, end)) and (
            sequence_ids != sorted(sequence_ids)
        ) == bool(expected_ids)


def test_rejects_out_of_range_phase(spark, ranks, tmp_path):
    with pytest.raises(ValueError, match="1 rows have a phase outside"):
        write_shards(
            make_documents(spark, [(-1, "early"), (0, "due")]),
            str(tmp_path),
            ranks,
            phase=col("doc_id"),
        )


def test_empty_input_writes_no_shards(spark, ranks, tmp_path):
    shards = write_shards(make_documents(spark, []), str(tmp_path), ranks)
    assert (
        shards.n_shards,
        list(shards.read()),
        read_index(spark, str(tmp_path)).count(),
    ) == (0, [], 0)
