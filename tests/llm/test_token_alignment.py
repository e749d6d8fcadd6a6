"""Tokenizer alignment against a plain walk over both token lists."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from pitwall.llm import token_alignment
from pitwall.llm.token_alignment import align_tokenizers
from pitwall.llm.vocabularies import vocabulary, vocabulary_file

TEXTS = [
    None, "", " ", "\n\n", "One two  three.", "One two  three.", " begins and ends with spaces  ", "a▁b", "Größe, niño, 漢字 и ещё 😀́",
    "<|endoftext|> and <s> are plain text</s>", "don't  stop\t\tnow 12345", "The quick brown fox. " * 3000, "x" * 500, "\x00\x7f\u0085",
]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def expected(texts, paths):
    """n_a, n_b, n_groups, n_links, n_best, count_sum and hash of every text."""
    a, b = vocabulary(vocabulary_file(paths[0])), vocabulary(vocabulary_file(paths[1]))
    own = Tokenizer.from_file(paths[0])
    own.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    rows, counts = [], Counter()
    for text in texts:
        whole = f" {text}".encode()
        of_a = own.encode(f" {text}", add_special_tokens=False).ids if text else []
        of_b = pieces.encode(text) if text else []
        if b"".join(a.tokens[i] for i in of_a) != whole or b"".join(b.tokens[i] for i in of_b) != whole:
            of_a, of_b = [], []
        groups, links, at_a, at_b, i, k = [([], [])], [], 0, 0, 0, 0
        while i < len(of_a) or k < len(of_b):
            if at_a <= at_b:
                groups[-1][0].append(of_a[i])
                at_a, i = at_a + len(a.tokens[of_a[i]]), i + 1
            else:
                groups[-1][1].append(of_b[k])
                at_b, k = at_b + len(b.tokens[of_b[k]]), k + 1
            if at_a == at_b:
                links.append((groups[-1][0][-1], groups[-1][1][-1]))
                groups.append(([], []))
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups[:-1])
        counts.update(links)
        rows.append((len(of_a), len(of_b), links, hashlib.sha256(written.encode()).hexdigest() if written else ""))
    most = Counter()
    for (_, to), n in counts.items():
        most[to] = max(most[to], n)
    sums = lambda links: (len(links), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links))
    return [(n_a, n_b, *sums(links), digest) for n_a, n_b, links, digest in rows], counts


@pytest.mark.parametrize("common", [1e-6, 0.01])
def test_alignment_equals_a_plain_walk(spark, paths, monkeypatch, common):
    monkeypatch.setattr(token_alignment, "COMMON", common)
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, row long")
    texts, pairs = align_tokenizers(docs, *paths)
    columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    want, counts = expected(TEXTS, paths)
    assert [tuple(r) for r in texts.orderBy("doc_id").select(*columns).collect()] == want
    assert {(r.a_id, r.b_id): r.links for r in pairs.collect()} == counts


def test_no_documents(spark, paths):
    texts, pairs = align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *paths)
    assert texts.isEmpty() and pairs.isEmpty()
