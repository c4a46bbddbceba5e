"""The conversation tree against brute force on small turns made up for the test."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest

from quayside.llm import conversation_trie as trie

TURNS = "turn long, text string, conv_id long, role string, depth int, size string, last string"
RULES = {"base": "conv_id - conv_id % 5", "n_head": "crc32(cast(string(conv_id) as binary)) % 9"}


def _brute_force(turns):
    convs = {}
    for conv, turn, role, text in sorted(turns, key=lambda t: (t[0], t[1] is not None, t[1])):
        convs.setdefault(conv, []).append((role or "", text or ""))
    rebuilt = {}
    for c, own in convs.items():
        h = zlib.crc32(str(c).encode()) % 9
        rebuilt[c] = convs.get(c - c % 5, [])[:h] + own[h:]
    members = {}
    for c, path in rebuilt.items():
        for d in range(len(path) + 1):
            members.setdefault(tuple(path[:d]), []).append(c)
    leaves, saved, children = ({node: 0 for node in members} for _ in range(3))
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs_in in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(convs_in) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted(
        (min(m), len(n), min(members[n[:-1]]) if n else None, len(m), children[n], leaves[n], saved[n],
         hashlib.sha256(",".join(str(c) for c in sorted(m) if len(rebuilt[c]) == len(n)).encode()).hexdigest())
        for n, m in members.items())


def _turns():
    rng = random.Random(3)
    texts = [None, "", "a", "é€", "hello there", "x" * 3000, "1:a"]
    turns = []
    for conv in [*range(0, 60), 70, 71, 74, 83, 10**12, 10**12 + 1]:
        if conv % 7 == 3:
            continue
        for turn in range(rng.choice([1, 2, 3, 7, 9, 12])):
            shared = turn < 3 and conv % 3
            turns.append((conv, turn or None, rng.choice(["user", None, "1"]) if not shared else "user",
                          texts[turn + 2] if shared else rng.choice(texts)))
    turns += [(90 + k, t, "user", f"t{t}") for k in range(5) for t in range(60)]
    return turns


def _frame(spark, turns):
    """Turns with columns whose names clash with those used inside, and one without an id."""
    rows = [(turn, text, conv, role, 1, "s", "l") for conv, turn, role, text in turns]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame([*rows, (1, "a", None, "user", 1, "s", "l")], TURNS).repartition(5)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: (r[0], r[1]))


@pytest.mark.parametrize("block,chunk", [(4096, 8192), (4, 2)])
def test_equals_brute_force(spark, monkeypatch, block, chunk):
    monkeypatch.setattr(trie, "CHAIN_BLOCK", block)
    monkeypatch.setattr(trie, "ID_CHUNK", chunk)
    turns = _turns()
    assert _rows(trie.conversation_trie(_frame(spark, turns), **RULES)) == _brute_force(turns)


def test_colliding_fingerprints_are_noticed_and_built_anew(spark):
    turns = _turns()
    assert _rows(trie.conversation_trie(_frame(spark, turns), **RULES, lanes=0)) == _brute_force(turns)


def test_one_long_conversation_spreads_over_tasks(spark):
    turns = [(5, t, "user", f"t{t % 11}") for t in range(700)] + [(6, 0, "user", "t0")]
    assert _rows(trie.conversation_trie(_frame(spark, turns), **RULES)) == _brute_force(turns)


def test_repeated_rows_are_turns_and_no_rows_give_no_nodes(spark):
    two = _rows(trie.conversation_trie(_frame(spark, [(0, 1, "user", "hi")] * 2), **RULES))
    assert [r[:7] for r in two] == [(0, 0, None, 1, 1, 1, 0), (0, 1, 0, 1, 1, 1, 0), (0, 2, 0, 1, 0, 1, 0)]
    assert trie.conversation_trie(_frame(spark, []), **RULES).collect() == []
