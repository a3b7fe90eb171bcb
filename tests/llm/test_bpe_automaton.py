"""The tokenization automaton against merging pair by pair."""

from __future__ import annotations

import json
import random

from shipshape.llm import bpe


def _merged(word, ranks):
    tokens = list(word)
    while pairs := [(ranks[pair], at) for at, pair in enumerate(zip(tokens, tokens[1:])) if pair in ranks]:
        at = min(pairs)[1]
        tokens[at:at + 2] = ["".join(tokens[at:at + 2])]
    return tokens


def test_follows_one_path_to_the_tokens_that_merging_gives():
    draw = random.Random(11)
    for _ in range(30):
        vocab, merges = list(bpe.byte_letters()), []
        tokens = ["a", "b", "c"]
        while len(merges) < 25:
            pair = draw.choice(tokens), draw.choice(tokens)
            # Only tokens that merging can reach, as training makes them.
            if "".join(pair) in tokens or _merged("".join(pair), {m: i for i, m in enumerate(merges)}) != list(pair):
                continue
            merges.append(pair)
            tokens.append("".join(pair))
        vocab += tokens[3:]
        spec = {"model": {"vocab": {token: i for i, token in enumerate(vocab)}, "merges": [" ".join(m) for m in merges]}}
        automaton, ranks = bpe.TokenAutomaton(json.dumps(spec).encode()), {m: i for i, m in enumerate(merges)}
        for size in [*range(12)] * 8 + [500]:
            word = "".join(draw.choice("abc") for _ in range(size))
            assert [vocab[i] for i in automaton.encode_word(word.encode())] == _merged(word, ranks), (merges, word)


def test_forgetting_words_and_pairs_changes_nothing(monkeypatch):
    with open(bpe.tokenizer_file(), "rb") as file:
        spec = file.read()
    draw = random.Random(3)
    text = " ".join("".join(draw.choice("etaoin é") for _ in range(draw.randrange(1, 12))) for _ in range(3000))
    whole = bpe.TokenAutomaton(spec).encode(text)
    monkeypatch.setattr(bpe, "KEPT_WORDS", 10)
    monkeypatch.setattr(bpe, "KEPT_PAIRS", 10)
    small = bpe.TokenAutomaton(spec)
    assert small.encode(text) == whole
    assert small.decode(whole) == text
