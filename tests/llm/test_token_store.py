import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from cutline.llm.perfect_hash import PerfectHash
from cutline.llm.queries import TOKENIZER_FILE
from cutline.llm.token_store import TokenStore
from cutline.llm.tokenization import Encoding, encoder
from tests.compare import collect_sorted_tuples
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_text

HOT_KEY_ROWS = [(50, generate_text(n % 3, 40)) for n in range(90)]
ROWS = (
    [(n * n, generate_text(n, 5 * n)) for n in range(30)]
    + HOT_KEY_ROWS
    + EDGE_CASE_DOCUMENTS
)


@pytest.fixture(scope="module")
def encoding():
    return Encoding.from_file(
        Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), 2, by_word=True
    )


@pytest.fixture(scope="module")
def library_ids(encoding):
    tokenizer = Tokenizer.from_str(encoding.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture(scope="module")
def expected(library_ids):
    """Return the expected token IDs for each (doc_id, copy) key, in storage order."""

    def sort_key(row):
        content_hash = np.uint64(
            xxh64_intdigest((row[1] or "").encode(), seed=42)
        ).astype(np.int64)
        return row[0] is not None, row[0], content_hash

    token_ids_by_key, copy_counts = {}, Counter()
    for doc_id, text in sorted(ROWS, key=sort_key):
        token_ids_by_key[doc_id, copy_counts[doc_id]] = library_ids(text)
        copy_counts[doc_id] += 1
    return token_ids_by_key


@pytest.fixture(scope="module")
def store_dir(spark, encoding, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("tokens"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    TokenStore.write(documents(spark, ROWS), output_dir, encoding, max_shard_bytes=2000)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    return output_dir


def test_shards_contain_raw_token_ids_in_key_order(spark, store_dir, expected):
    shards = TokenStore.open(spark, store_dir).shards
    stored_ids = np.concatenate(
        [np.fromfile(Path(store_dir, name), "<u2") for name in shards]
    )
    assert len(shards) > 8 and stored_ids.tolist() == sum(expected.values(), [])


def test_fetch_returns_tokens_for_every_indexed_key(spark, store_dir, expected):
    store = TokenStore.open(spark, store_dir)
    offsets = np.cumsum([0, *map(len, expected.values())]).tolist()
    assert collect_sorted_tuples(store.fetch(store.keys(spark))) == [
        (*key, offset, len(token_ids), np.array(token_ids, "<u4").tobytes())
        for offset, (key, token_ids) in zip(offsets, expected.items())
    ]


def test_hot_key_is_written_by_multiple_tasks(spark, store_dir):
    store = TokenStore.open(spark, store_dir)
    hot_key_df = spark.read.parquet(f"{store_dir}/{store.catalog}").where("doc_id = 50")
    assert (
        len(
            {
                store.shards[shard].split("-")[1]
                for (shard,) in collect_sorted_tuples(hot_key_df, "shard")
            }
        )
        > 3
    )


def test_fetch_skips_missing_keys_and_preserves_duplicates(spark, store_dir):
    keys = [(n, 0) for n in range(1000, 3000)] + [(4, 1), (4, None), (25, 0), (25, 0)]
    keys_df = documents(spark, keys, "doc_id long, copy int")
    assert collect_sorted_tuples(
        TokenStore.open(spark, store_dir).fetch(keys_df), "doc_id"
    ) == [(25,), (25,)]


def test_point_lookups(spark, store_dir, expected):
    with TokenStore.open(spark, store_dir).lookup() as get_tokens:
        assert {key: get_tokens(*key).tolist() for key in expected} == expected
        assert all(get_tokens(doc_id) is None for doc_id in range(1000, 1200))


@settings(max_examples=300)
@given(
    st.lists(
        st.text() | st.sampled_from([*" \t\n\x0b\x85\xa0́Σİ", "'s", "<|endoftext|>"])
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoding, library_ids, fragments):
    text = "".join(fragments)
    assert np.frombuffer(
        encoder(encoding)(text.encode()), "<u2"
    ).tolist() == library_ids(text)


@settings(max_examples=500)
@given(
    st.text(
        st.characters(max_codepoint=0x17F, categories=["L", "P", "S", "Zs"]), max_size=6
    )
)
def test_short_latin_word_encoding_matches_reference_tokenizer(
    encoding, library_ids, text
):
    assert np.frombuffer(
        encoder(encoding)(text.encode()), "<u2"
    ).tolist() == library_ids(text)


def test_whitespace_preserving_tokenizer_with_32_bit_ids():
    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_ids = Tokenizer.from_file(str(path)).encode("a  b\n\nc").ids
    encoded = encoder(Encoding.from_file(path, end_id=70_000))(b"a  b\n\nc")
    assert np.frombuffer(encoded, "<u4").tolist() == [*token_ids, 70_000]
    with pytest.raises(ValueError, match="word by word"):
        Encoding.from_file(path, end_id=2, by_word=True)


@pytest.mark.parametrize("n_keys", [0, 1, 2, 65, 100_000])
def test_perfect_hash_is_minimal_and_compact(n_keys):
    keys = np.column_stack(np.divmod(np.arange(n_keys, dtype=np.uint64), 3))
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized)(keys)) == list(range(n_keys))
    assert 8 * len(serialized) <= 3.5 * n_keys + 512


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="not distinct"):
        PerfectHash.build(np.ones((2, 1), np.uint64))


def test_empty_table(spark, encoding, folder):
    store = TokenStore.write(documents(spark, []), folder, encoding)
    assert store.shards == [] and store.fetch(store.keys(spark)).count() == 0
    with store.lookup() as get_tokens:
        assert get_tokens(1) is None
