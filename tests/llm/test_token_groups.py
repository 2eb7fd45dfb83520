"""Token groups and links against a plain version that reads every text whole."""

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from sitepulse.llm.token_groups import token_groups, token_links

SCHEMA = "doc_id long, text string, a string, place int"
FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def tokenizers():
    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    return a, b


def groups_of(text, tokenizers):
    """Lists of (A ids, B ids, links), found by walking through both token lists byte by byte."""
    a, b = tokenizers
    text, out = " " + (text or ""), []
    a_ids, b_ids = a.encode(text, add_special_tokens=False).ids, b.encode(text[1:])
    owner = [], []
    for i, token in enumerate(a_ids):
        owner[0].extend([i] * len(a.id_to_token(token)))  # a character a byte
    spelled = b""
    for i, token in enumerate(b_ids):
        piece = b.id_to_piece(token)
        own = bytes([int(piece[3:5], 16)]) if b.is_byte(token) else piece.replace("▁", " ").encode()
        spelled += own
        owner[1].extend([i] * len(own))
    if len(text) == 1 or spelled != text.encode() or ByteLevel().decode([a.id_to_token(t) for t in a_ids]) != text:
        return []
    start = 0
    for end in range(1, len(owner[0]) + 1):
        if end == len(owner[0]) or all(o[end] != o[end - 1] for o in owner):
            pairs = sorted(set(zip(owner[0][start:end], owner[1][start:end])))
            out.append(([a_ids[i] for i in sorted({p[0] for p in pairs})], [b_ids[i] for i in sorted({p[1] for p in pairs})], [(a_ids[i], b_ids[j]) for i, j in pairs]))
            start = end
    return out


def spelled(groups):
    return ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b, _ in groups)


def brute_force(rows, tokenizers):
    found = [(doc, groups_of(text, tokenizers)) for doc, text, *_ in rows]
    count = Counter(pair for _, groups in found for *_, links in groups for pair in links)
    best = Counter()
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    out = []
    for doc, groups in found:
        links = [pair for *_, own in groups for pair in own]
        digest = hashlib.sha256(spelled(groups).encode()).hexdigest() if groups else ""
        out.append((doc, sum(len(a) for a, *_ in groups), sum(len(b) for _, b, _ in groups), len(groups), len(links),
                    sum(count[p] == best[p[1]] for p in links), sum(count[p] for p in links), digest))
    return sorted(out, key=str)


def made_up_rows():
    rng = random.Random(11)
    words = ["the", "naïve", "don't", "Straße", "漢字かな", "\U0001f600\U0001f468‍\U0001f469", "x" * 90, "123,456.78", "<|endoftext|>", "</s>", "é", " ", " ", "\x00", "''s", "_a-b"]
    odd = [None, "", " ", "  ", " a", "a ", "a  b   c ", "\n\n x\n", "a　 b", "▁a", "a ▁ b", "\t", "é", "a  b c  d"]
    rows = [(i, text, "a", i) for i, text in enumerate(odd)] + [(None, "no id", "b", 1), (3, "same id", "b", 1), (3, "same id", "b", 1)]
    for i in range(40):
        rows.append((100 + i, "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\n", ", ", ""]) for _ in range(rng.randint(1, 60))), "c", None))
    return rows + [rows[-1], rows[-2], (500, "漢字かな" * 60, "d", 1), (501, "word " * 300, "d", 1), (502, "word " * 100 + "▁" + "word " * 100, "d", 1)]


def test_equals_brute_force(spark, tokenizers):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    for chunk in (1 << 16, 40):
        assert sorted([tuple(r) for r in token_links(docs, *FILES, chunk).collect()], key=str) == brute_force(rows, tokenizers)


def test_groups_as_text(spark, tokenizers):
    rows = [(1, "Tokenizers disagree, don't they?", "a", 1), (2, None, "a", 1), (3, "Tokenizers disagree, don't they? " * 9, "a", 1)]
    found = token_groups(spark.createDataFrame(rows, SCHEMA), *FILES, chunk=60).collect()
    for doc, text, *_ in rows:
        own = [r.groups for r in sorted(found, key=lambda r: r.place) if r.doc_id == doc and r.groups]
        assert ";".join(own) == spelled(groups_of(text, tokenizers))


def test_empty_table(spark):
    assert token_links(spark.createDataFrame([], SCHEMA), *FILES).count() == 0
