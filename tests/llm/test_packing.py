import os
import random
import zlib
from collections import defaultdict
from itertools import combinations, permutations

import numpy as np
from tokenizers import Tokenizer

from medreg.llm.packing import WordIds, best_fit, local_search, pack_documents
from tests.llm.samples import clashing, frame, overlapping

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_round_trip(spark):
    texts = overlapping(4) + ["It's   A test, d'été — 12345 ½  x　y <|endoftext|> İstanbul ΣΑΣ é​'s",
                              "n" * 3000 + " " + "ab " * 500]
    rows = list(enumerate(texts)) + [(None, texts[0]), (7, texts[7])]
    size = 256
    got = pack_documents(clashing(frame(spark, rows)), VOCABULARY, size).collect()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    expected = []
    for i, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for piece, at in enumerate(range(0, len(ids), size)):
            part = np.array(ids[at:at + size], "<u4")
            expected.append((i, piece, at, len(part), zlib.crc32(part.tobytes())))
    assert sorted((tuple(r)[:5] for r in got), key=repr) == sorted(expected, key=repr)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= size
    total = sum(r.length for r in got)
    assert len(sequences) <= -(-total // size) + 2


def test_ids_equal_those_of_the_tokenizer():
    ids, tokenizer, rng = WordIds(VOCABULARY), Tokenizer.from_file(VOCABULARY), random.Random(6)
    parts = ["<|endoftext|>", "<|ENDOFTEXT|>", "<|EndOfText|>x", "<|", "|>", "A", "b", " ", "\n", ".", "<|startoftext|>", "É", "'S", "1"]
    for _ in range(2000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        assert np.frombuffer(ids.text_ids(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_search_empties_sequences():
    rng = random.Random(1)
    for _ in range(20):
        lengths = [rng.randrange(20, 60) for _ in range(80)]
        bins = best_fit(lengths, 100)
        better = local_search([list(b) for b in bins], lengths, 100)
        assert sorted(i for b in better for i in b) == list(range(80))
        assert all(sum(lengths[i] for i in b) <= 100 for b in better)
        assert len(better) <= len(bins)
    # best fit leaves three sequences here, a swap of two pieces for one makes it two
    lengths = [50, 40, 35, 30, 25, 20]
    assert len(local_search(best_fit(lengths, 100), lengths, 100)) == 2


def test_no_exchange_is_left():
    rng = random.Random(4)
    for _ in range(10):
        lengths = [rng.randrange(20, 60) for _ in range(60)]
        bins = local_search(best_fit(lengths, 100), lengths, 100)
        if len(bins) == -(-sum(lengths) // 100):
            continue
        parts = [[lengths[i] for i in b] for b in bins]
        for a, b in permutations(parts, 2):
            if sum(a) <= sum(b) < 100:
                for taken in [*combinations(a, 1), *combinations(a, 2)]:
                    for less in (0, *b):
                        gain = sum(taken) - less
                        assert gain <= 0 or sum(b) + gain > 100


def test_search_reaches_all_underfull_sequences():
    rng = random.Random(5)
    lengths = [rng.randrange(900, 2500) for _ in range(3000)]  # best fit leaves hundreds of sequences underfull
    fewest = -(-sum(lengths) // 4096)
    bins = best_fit(lengths, 4096)
    better = local_search([list(b) for b in bins], lengths, 4096)
    assert sorted(i for b in better for i in b) == list(range(3000)) and max(sum(lengths[i] for i in b) for b in better) <= 4096
    assert len(better) - fewest < 0.6 * (len(bins) - fewest)


def test_empty_table(spark):
    assert pack_documents(frame(spark, []), VOCABULARY).collect() == []
