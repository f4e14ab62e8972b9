"""Tokenizer alignment against a plain version over small texts made up for the tests."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from panelmart.llm import alignment
from panelmart.llm.tokens import tokenizer_file

FIRST, SECOND = "byte_bpe_50k.json", "piece_bpe_32k.model"
ODD_TEXTS = [None, "", " ", "a  b", " lead", "trail ", "a\n b", "x\n  y", "<|endoftext|> a<s> </s>", "a▁b", "　x 日本", "é é",
             "a\x00b \x01 c", "\t\t x", "x\x1c y", "'s it's we'll", "   ", "ﬁ x² 12 345", "w " * 3000, "q" * 5000, "<0x41> A"]


def plain_alignment(texts):
    """Token by token: counts, links and groups of every text, then the links' counts."""
    a_model = Tokenizer.from_str(tokenizer_file(FIRST))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], SECOND))
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}

    def spans(pieces):
        at = [0]
        for p in pieces:
            at.append(at[-1] + len(p))
        return list(zip(at, at[1:]))

    found, counts = [], Counter()
    for text in texts:
        a = a_model.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_model.encode(text or "")
        pieces_a = [bytes(byte_of[c] for c in a_model.id_to_token(i)) for i in a]
        pieces_b = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(b_model.id_to_piece, b))]
        if not text or not b"".join(pieces_a) == b"".join(pieces_b) == (" " + text).encode():
            found.append(None)
            continue
        at_a, at_b = spans(pieces_a), spans(pieces_b)
        links, first = [], 0
        for i, (start, end) in enumerate(at_a):
            while at_b[first][1] <= start:
                first += 1
            j = first
            while j < len(b) and at_b[j][0] < end:
                links.append((a[i], b[j]))
                j += 1
        cuts, groups, i, j = sorted({e for _, e in at_a} & {e for _, e in at_b}), [], 0, 0
        for cut in cuts:
            until_i, until_j = sum(e <= cut for _, e in at_a[i:i + 99]) + i, sum(e <= cut for _, e in at_b[j:j + 99]) + j
            groups.append(",".join(map(str, a[i:until_i])) + "|" + ",".join(map(str, b[j:until_j])))
            i, j = until_i, until_j
        counts.update(links)
        found.append((len(a), len(b), len(cuts), links, ";".join(groups)))
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [(0, 0, 0, 0, "", 0, 0) if f is None else
            (*f[:3], len(f[3]), f[4], sum(counts[x] == highest[x[1]] for x in f[3]), sum(counts[x] for x in f[3])) for f in found]


@pytest.mark.parametrize("most_pairs", [4_000_000, 40])
def test_alignment_equals_the_plain_version(spark, most_pairs):
    rng = random.Random(2)
    texts = ODD_TEXTS + ODD_TEXTS[3:7] + [
        " ".join(rng.choice(["the", "Of", "unbelievable,", "x1\ny", "naïve", "antidisestablishment"]) for _ in range(rng.randint(1, 60))) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_a string").repartition(5)
    got = alignment.align_tokenizers(docs, tokenizer_file(FIRST), alignment.model_file(SECOND), most_pairs=most_pairs)
    assert got.columns == ["doc_id", *alignment.ADDED]
    assert [tuple(r)[1:] for r in sorted(got.collect())] == plain_alignment(texts)


def test_a_full_cache_changes_no_result():
    spec, model = tokenizer_file(FIRST), alignment.model_file(SECOND)
    small, large = alignment.Aligner(spec, model, most=3), alignment.Aligner(spec, model)
    for text in ["one two three", "two four five six", "one seven"]:
        results = []
        for aligner in (small, large):
            numbers, _, sound = aligner.align([text])
            results.append((";".join(aligner.groups[n] for n in numbers), aligner.sizes[numbers].tolist(), sound.tolist()))
            if aligner.full():
                aligner.clear()
        assert results[0] == results[1]


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(1).integers(0, 2 ** 50, 20_000))
    copy = alignment.PerfectHash.from_bytes(alignment.PerfectHash.of(keys).to_bytes())
    assert np.array_equal(np.sort(copy.numbers(keys)), np.arange(len(keys)))
    assert len(copy.to_bytes()) * 8 < 6 * len(keys)


def test_empty_table_gives_an_empty_result(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_tokenizers(docs, tokenizer_file(FIRST), alignment.model_file(SECOND)).collect() == []
