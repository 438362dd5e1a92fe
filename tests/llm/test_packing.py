"""Packed pieces have the tokenizer's own ids, fill sequences without gaps, and need few of them."""

from __future__ import annotations

import os
import random
import struct
import zlib
from collections import defaultdict

import numpy as np
import pytest

from closeout.llm.packing import lower_bound, pack_documents

SCHEMA = "doc_id bigint, text string, length string, piece string"


@pytest.mark.parametrize("per_group, spare", [(1024, 1.01), (8, 1.1)])
def test_pieces_hold_all_ids_and_sequences_have_no_gaps(spark, per_group, spare):
    from tokenizers import Tokenizer

    path, length = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 64
    tokenizer, rng = Tokenizer.from_file(path), random.Random(2)
    words = ["Oak", "elm,", "straße", "日本。", "3.14", "don't", "<|x", "end.", "\n", "a" * 90]
    rows = [(i, " ".join(rng.choices(words, k=rng.randrange(30)))) for i in range(300)] + [(500, None), (501, ""), (502, "elm " * 5000), (7, "elm")]
    placed = pack_documents(spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA), path, length, per_group).collect()
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        cut = [ids[i:i + length] for i in range(0, len(ids), length)]
        expected += [(doc_id, k, k * length, len(c), zlib.crc32(struct.pack(f"<{len(c)}I", *c))) for k, c in enumerate(cut)]
    assert sorted(tuple(p)[:5] for p in placed) == sorted(expected)
    sequences = defaultdict(list)
    for p in placed:
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        parts.sort()
        assert [at for at, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= length
    assert len(sequences) <= lower_bound(np.array([p.length for p in placed]), length) * spare
