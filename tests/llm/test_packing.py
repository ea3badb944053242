"""Packing: every id in exactly one piece, no gaps, neighbours side by side."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from reelhouse.llm.packing import hilbert_keys, packed_pieces
from reelhouse.llm.tokens import tokenizer_path


def test_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_keys(cells, bits=3)
    assert sorted(keys) == list(range(512))
    path = cells[np.argsort(keys)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_pieces_rebuild_every_document(documents):
    texts = [(1, None), (2, ""), (3, "word " * 9000), (4, "a b c"), (4, "a b c"), (None, "no id"), (5, "one<|endoftext|> two"),
             *[(10 + k, f"text {k} " * (k % 40)) for k in range(300)]]
    docs = documents(texts).repartition(5).selectExpr("*", "1 as ids", "2 as row", "3 as place")
    pieces = packed_pieces(docs, length=256).collect()
    model = Tokenizer.from_file(tokenizer_path())
    want = sorted(((d, model.encode(t or "").ids + [1]) for d, t in texts), key=repr)
    by_place, sequences = [], defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        sequences[p.sequence_id].append((p.offset, p.length))
        by_place.append((p.sequence_id * 256 + p.offset - p.start, p.start, p.doc_id, p.doc_tokens,
                         np.frombuffer(p.ids, "<u4").tolist()))
    found = defaultdict(list)
    for place, start, doc, n, ids in sorted(by_place, key=lambda x: x[:2]):
        assert len(found[place, doc, n]) == start
        found[place, doc, n] += ids
    assert sorted(((doc, ids) for (_, doc, n), ids in found.items()), key=repr) == want
    for number, spans in sequences.items():
        filled = 0
        for offset, size in sorted(spans):
            assert offset == filled
            filled += size
        assert filled == 256 or number == max(sequences)
    assert sorted(sequences) == list(range(len(sequences)))


def test_documents_with_the_same_words_lie_together(documents):
    """Two invented vocabularies: nearly all neighbours share one."""
    docs = documents([(k, " ".join(f"{'red' if k % 2 else 'blue'}{(k * j) % 7}" for j in range(60)))
                      for k in range(200)])
    rows = sorted(packed_pieces(docs).collect(), key=lambda p: (p.sequence_id, p.offset))
    kinds = [p.doc_id % 2 for p in rows]
    assert sum(a != b for a, b in zip(kinds, kinds[1:])) < 60


def test_empty_table(documents):
    assert packed_pieces(documents([])).collect() == []
