"""Token counts against a plain search for the best segmentation."""

from __future__ import annotations

import math
import os
import random

import pyarrow as pa

from panelrates.llm import token_counts
from panelrates.llm.token_counts import BYTE_SCORE, Vocabulary, count_texts, count_tokens


def best_count(word: bytes, scores: dict[bytes, float]) -> int:
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        options = [(best[end - 1][0] + BYTE_SCORE, best[end - 1][1] + 1)]
        for start in range(end):
            if word[start:end] in scores:
                options.append((best[start][0] + scores[word[start:end]], best[start][1] + 1))
        best.append(max(options, key=lambda o: o[0]))
    return best[-1][1]


def test_counts_match_a_plain_search():
    rng = random.Random(9)
    pieces = list(dict.fromkeys("".join(rng.choice("abcé▁") for _ in range(rng.randint(1, 6))) for _ in range(120)))
    scores = {p.encode(): -math.log(k + 2.7) for k, p in enumerate(pieces)}
    texts = [" ".join("".join(rng.choice("abcéx") for _ in range(rng.randint(1, 14))) for _ in range(rng.randint(0, 40))) for _ in range(60)]
    texts += [None, "", " \n ", "a" * 3000, "same same same"]
    # Long words that share beginnings of all lengths, one being the beginning of another.
    stem = "".join(rng.choice("abcéx") for _ in range(400))
    texts += [" ".join(stem[:k] + "".join(rng.choice("abcéx") for _ in range(90)) for k in (0, 1, 70, 200, 399)), stem, stem[:150]]
    words, tokens = count_texts(pa.array(texts), Vocabulary.of(pieces))
    assert list(words) == [len((t or "").split()) for t in texts]
    assert list(tokens) == [sum(best_count(("▁" + w).encode(), scores) for w in (t or "").split()) for t in texts]


def test_pieces_across_stretches_of_a_long_word(monkeypatch):
    vocabulary = Vocabulary.of(["ab", "abc", "cab", "bca", "a"])
    texts = pa.array(["abcabbcaab" * 50])
    _, whole = count_texts(texts, vocabulary)
    monkeypatch.setattr(token_counts, "STRETCH", 7)
    _, cut = count_texts(texts, vocabulary)
    assert list(whole) == list(cut)


def test_counts_with_a_public_vocabulary(spark):
    from sentencepiece import SentencePieceProcessor

    rows = [(1, "The quick brown fox jumps over the lazy dog."), (2, None), (None, "x"), (2, "naïve café 漢字 \U0001f600"), (3, "z" * 20_000)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {(r["doc_id"], r["n_words"]): r["n_tokens"] for r in count_tokens(df).collect()}
    assert found[2, 0] == 0 and found[None, 1] >= 1 and len(found) == 5
    own = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert abs(found[1, 9] - len(own.encode(rows[0][1]))) <= 3
    assert count_tokens(df.limit(0)).collect() == []
