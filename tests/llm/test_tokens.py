import zlib
from collections import Counter, defaultdict
from functools import lru_cache
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chronofeat.llm.packing import pack_documents, packing_plan
from chronofeat.llm.perfect_hash import PerfectHash, fingerprints
from chronofeat.llm.token_shards import ShardReader, read_token_shards, write_token_shards
from chronofeat.llm.tokens import WordEncoder, encoder, read_tokenizer


@pytest.fixture(scope="module")
def content():
    return read_tokenizer()


@lru_cache
def fresh_tokenizer(content):
    return Tokenizer.from_str(content)


def plain_ids(content, text):
    return fresh_tokenizer(content).encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("abTé ß\n\t.,'s12 漢* "), max_size=30))
def test_word_by_word_ids_equal_those_of_whole_texts(text):
    content = read_tokenizer()
    assert np.frombuffer(encoder(content).encode([text])[0], "<u4").tolist() == plain_ids(content, text)


def test_strings_of_added_tokens_get_their_own_id(content):
    texts = ["one <|endoftext|> two", "<|endoftext|>", "a<|endoftext|>b c", "one <|endoftext two"]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in WordEncoder(content).encode(texts)] == [plain_ids(content, text) for text in texts]
    assert plain_ids(content, texts[0]) == [505, 220, 50256, 734]


def test_other_tokenizers_are_used_as_they_are(content):
    other = WordEncoder(content.replace('"use_regex":true', '"use_regex":false'))
    assert not other.by_word and other.encode(["a b"])[0]


def test_perfect_hash_numbers_each_key_once():
    keys = np.random.default_rng(1).choice(10**12, 20_000, replace=False) - 10**11
    index = PerfectHash.build(keys)
    again = PerfectHash.unpacked(index.packed(), index.sizes)
    assert sorted(again.number(keys)) == list(range(len(keys)))
    assert PerfectHash.build(keys[:0]).number(keys[:3]).tolist() == [-1] * 3
    assert len(set(fingerprints(keys).tolist())) > 19_900


def test_shards_return_every_document(odd_docs, make_docs, content):
    odd_docs = odd_docs.union(make_docs([(n // 2, f"short text {n}") for n in range(100, 2600)])).coalesce(1)
    rows = odd_docs.collect()
    manifest = write_token_shards(odd_docs, content, shard_bytes=4000)
    got = sorted(read_token_shards(manifest).collect(), key=lambda r: r["start"])
    assert manifest.count() > 1
    assert Counter((r["doc_id"], r["ids_crc32"]) for r in got) == Counter(
        (r["doc_id"], zlib.crc32(np.array([*plain_ids(content, r["text"]), 0], "<u4").tobytes())) for r in rows
    )
    keys = [r["doc_id"] for r in got]
    assert keys == sorted(keys, key=lambda k: (k is not None, k))
    assert [r["start"] for r in got] == np.cumsum([0, *(r["n_tokens"] for r in got[:-1])]).tolist()
    shard = ShardReader(manifest.orderBy("start").collect()[-1]["path"])
    assert shard.find(np.array([10**9]))[1].tolist() == [0]
    assert read_token_shards(write_token_shards(odd_docs.limit(0), content)).count() == 0


def fewest(sizes, capacity):
    """Fewest sequences for a handful of pieces, by trying every way to fill one with the first piece."""
    if not sizes:
        return 0
    first, rest = sizes[0], sizes[1:]
    best = len(sizes)
    for k in range(len(rest) + 1):
        for others in combinations(range(len(rest)), k):
            if first + sum(rest[i] for i in others) <= capacity:
                best = min(best, 1 + fewest([s for i, s in enumerate(rest) if i not in others], capacity))
    return best


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=7))
def test_plan_is_valid_and_near_the_fewest(sizes):
    check_plan(Counter(sizes), 20, slack=1, best=fewest(sizes, 20))


def test_plan_of_many_pieces_is_near_the_lower_bound():
    rng = np.random.default_rng(3)
    counts = Counter(rng.integers(1, 1025, 50_000).tolist())
    used = check_plan(counts, 1024)
    assert used <= 1.01 * sum(n * k for n, k in counts.items()) / 1024


def check_plan(counts, capacity, slack=0, best=None):
    slots, used = packing_plan(counts, capacity)
    ranks, spans = defaultdict(list), defaultdict(list)
    for s in slots:
        for i in range(s.n * s.per):
            ranks[s.length].append(s.rank + i)
            at = s.offset + i % s.per * s.length
            spans[s.sequence + i // s.per].append((at, at + s.length))
    assert {size: sorted(r) for size, r in ranks.items()} == {size: list(range(n)) for size, n in counts.items()}
    for pieces in spans.values():
        ends = [0, *(end for _, end in sorted(pieces))]
        assert [start for start, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= capacity
    assert len(spans) == used
    assert best is None or used <= best + slack
    return used


def test_packed_pieces_hold_every_document(odd_docs, content):
    pieces = pack_documents(odd_docs, content, capacity=256).collect()
    places, texts = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p["ids"]) == 4 * p["length"] and p["length"] <= 256
        places[p["sequence_id"]].append((p["offset"], p["length"]))
        texts[p["doc_id"]].append((p["piece"], p["start"], p["ids"]))
    for spans in places.values():
        assert [at for at, _ in sorted(spans)] == np.cumsum([0, *(n for _, n in sorted(spans))])[:-1].tolist()
        assert sum(n for _, n in spans) <= 256
    for row in odd_docs.where("doc_id in (2, 3, 4, 5, 6, -8)").collect():
        own = [ids for _, _, ids in sorted(texts[row["doc_id"]])]
        assert np.frombuffer(b"".join(own), "<u4").tolist() == [*plain_ids(content, row["text"]), 2]
        assert {len(ids) for ids in own[1:]} <= {1024}
    assert pack_documents(odd_docs.limit(0), content).count() == 0
