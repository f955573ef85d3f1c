import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from chronofeat.llm.mixture_packing import SERVING, Plan, pack_mixture
from chronofeat.llm.word_ids import read_word_tokenizer


def lay_out(tokens, capacity, weights=None):
    """Place random documents of the given queues; {sequence: [(offset, length, queue)]}, all places checked."""
    draw, plan, texts = random.Random(1), Plan(tokens, capacity, weights), []
    for queue, total in enumerate(tokens):
        at = 0
        while at < total:
            length = min(total - at, draw.choice([1, 5, 300, 2000]))
            texts.append((queue, at, length))
            at += length
    columns = np.array(texts, np.int64).reshape(-1, 3).T
    held, covered = defaultdict(list), defaultdict(int)
    for text, start, length, sequence, offset in zip(*plan.place(*columns), strict=True):
        assert start == covered[text]
        covered[text] += length
        held[sequence].append((offset, length, texts[text][0]))
    assert [covered[n] for n in range(len(texts))] == [length for *_, length in texts]
    assert set(held) == set(range(plan.sequences))
    for places in held.values():
        end = 0
        for offset, length, _ in sorted(places):
            assert offset == end
            end += length
        assert end == capacity or end & (end - 1) == 0
    return held


@pytest.mark.parametrize("tokens", [[], [0], [1], [5000], [300_001, 40_007, 40_100, 977, 3], [64] * 40, [1_000_000, 999], [2**17, 2**17]])
def test_fills_sequences_without_gaps(tokens):
    lay_out(tokens, 2048)
    lay_out(tokens, 64, [n % 3 for n in range(len(tokens))])


def test_sequences_keep_the_shares():
    tokens = [900_000, 300_000, 60_000, 59_990, 10_000]
    held = lay_out(tokens, 2048)
    taken = np.zeros(len(tokens))
    for sequence in range(len(held) - 10):  # the last ones take what is left
        for _, length, queue in held[sequence]:
            taken[queue] += length
        due = (sequence + 1) * 2048 * np.array(tokens) / sum(tokens)
        assert (abs(taken - due) < 4 * SERVING + 0.01 * due).all()


def test_given_weights_hold_until_a_source_is_used_up():
    held = lay_out([100_000, 400_000, 50_000], 2048, [1.0, 1.0, 0.0])
    for sequence in range(90):
        taken = [sum(length for _, length, queue in held[sequence] if queue == q) for q in range(3)]
        assert taken == [1024, 1024, 0]


@pytest.mark.parametrize("weights", [None, {"a": 3.0, None: 1.0}])
def test_packs_every_document(odd_docs, weights):
    content = read_word_tokenizer()
    library = Tokenizer.from_str(content)
    docs = odd_docs.withColumnRenamed("n_chars", "ids")
    want = defaultdict(list)
    for row in docs.collect():
        want[row["doc_id"]].append(library.encode(row["text"] or "", add_special_tokens=False).ids + [1])
    got, ends = defaultdict(dict), defaultdict(list)
    for row in pack_mixture(docs, content, weights=weights).collect():
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert len(ids) == row["length"]
        got[row["doc_id"], row["doc_tokens"]].setdefault(row["start"], []).append(ids)
        ends[row["sequence_id"]].append((row["offset"], row["offset"] + row["length"]))
    for (key, total), pieces in got.items():
        texts = [ids for ids in want[key] if len(ids) == total]
        if len(texts) == 1:
            assert [x for start in sorted(pieces) for x in pieces[start][0]] == texts[0]
        assert sum(len(ids) for same in pieces.values() for ids in same) == total * len(texts)
    assert {(key, len(ids)) for key, texts in want.items() for ids in texts} == set(got)
    for places in ends.values():
        places.sort()
        assert [a for a, _ in places] == [0, *(b for _, b in places[:-1])]
        assert places[-1][1] == 2048 or places[-1][1] & (places[-1][1] - 1) == 0
    assert pack_mixture(docs.limit(0), content).count() == 0
