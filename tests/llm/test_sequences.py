import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from learnlens.llm.sequences import first_fit, pack_sequences
from learnlens.llm.tokens import encoder


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ids_of(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def test_first_fit_matches_slow_search():
    rng = random.Random(1)
    lengths = sorted((rng.randint(1, 100) for _ in range(700)), reverse=True)
    room, want = [], []
    for length in lengths:
        n = next((n for n, r in enumerate(room) if r >= length), len(room))
        room += [100] * (n == len(room))
        room[n] -= length
        want.append(n)
    assert first_fit(lengths, 100) == want
    assert first_fit([], 100) == [] and first_fit([100], 100) == [0]


def test_ids_are_those_of_the_tokenizer():
    """Made-up texts of odd white space, letters, digits and marks."""
    rng = random.Random(2)
    parts = [*" \t\n\r\x0b\x0c\x1c\x1f\x85\xa0 ​　﻿", *"ab'sltve12²一é!?.-_😀", "'s", "'ll", "<|endoftext|>", "  ", " word"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 14))) for _ in range(5000)] + ["x" * 5000, " " * 5000]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        plain = Tokenizer.from_file(vocabulary(name))
        plain.encode_special_tokens = True
        encode = encoder(vocabulary(name))
        for text in texts:
            assert ids_of(encode(text)) == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_sequences_hold_every_token_once(spark, make_docs):
    rng = random.Random(3)
    rows = [(i, " ".join(f"w{rng.randint(0, 99)}" for _ in range(rng.randint(0, 200))), "a") for i in range(400)]
    rows += [(1000, None, None), (1001, "", None), (None, "no id", "s1"), (5, rows[5][1], "a"), (1002, "x " * 9000, "s0")]
    encode = encoder(vocabulary("byte_bpe_50k.json"))
    got = pack_sequences(make_docs(rows), vocabulary("byte_bpe_50k.json"), capacity=256, group_pieces=200).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        assert len(r.tokens) == 4 * r.length
        pieces[r.doc_id].append((r.start, r.length, r.doc_tokens, r.tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text, _ in rows:
        ids, copies = ids_of(encode(text or "")) + [1], 2 if i == 5 else 1
        own = sorted(pieces[i])[::copies]
        assert sum((ids_of(p[3]) for p in own), []) == ids and {p[2] for p in own} == {len(ids)} and len(pieces[i]) == copies * len(own)
        assert [p[0] for p in own] == list(range(0, len(ids), 256))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert sum(r.length for r in got) >= 0.97 * 256 * len(sequences)
    assert pack_sequences(make_docs([]), vocabulary("byte_bpe_50k.json")).count() == 0
