"""Packing: ids as the tokenizer gives them, every id in one place, little padding."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from sitepulse.llm.packing import WordIds, packed_documents, sequence_plan

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_every_id_once_and_in_order(spark, sf0001):
    """Given documents and made-up odd ones: special strings, marks, rare letters, control characters."""
    odd = [(None, None), (-1, ""), (-2, " \n\t "), (-3, "İstanbul ΣΑΣ Å é don't <|endoftext|> a<|endoftext|>b x y z \x00 \x1c 12 ½ 你好 🙂"), (-4, "wörd " * 9000), (-4, "again")]
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))
    tokenizer = Tokenizer.from_file(TOKENIZER)
    wanted = defaultdict(list)
    for r in docs.collect():
        wanted[r.doc_id].append(np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4"))
    got = packed_documents(docs.repartition(3), TOKENIZER, 512).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in got:
        by_doc[r.doc_id].append((r.start, r.length, r.ids_crc32, r.doc_tokens))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert {k: sorted(v) for k, v in by_doc.items()} == {
        k: sorted((a, len(x[a:a + 512]), zlib.crc32(x[a:a + 512].tobytes()), len(x)) for x in v for a in range(0, len(x), 512)) for k, v in wanted.items()}
    for pieces in by_sequence.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 512
    total = sum(len(x) for v in wanted.values() for x in v)
    assert len(by_sequence) <= total / 512 * 1.02 + 2


def test_plan_fills_exactly_where_it_can():
    assert sequence_plan({7: 2, 5: 1, 3: 4, 2: 1}, 10) == [(2, {7: 1, 3: 1}), (1, {5: 1, 3: 1, 2: 1}), (1, {3: 1})]


def test_empty_table(spark):
    assert packed_documents(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).count() == 0


def test_spellings_of_a_word_share_its_ids():
    words = WordIds(TOKENIZER)
    ids, first = words.encode(pa.array(["The the, the. The! word", "Word"]), 2)
    assert {*words.words.known} == {"the", "word", ",", ".", "!"}
    assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == [[*words.tokenizer.encode(x, add_special_tokens=False).ids, 2] for x in ("The the, the. The! word", "Word")]


def test_odd_texts_keep_their_ids():
    """Made-up texts of capitals, signs, accents that join letters, and special strings."""
    words, rng = WordIds(TOKENIZER), random.Random(3)
    parts = [*"abstHTJWYK,.;:!?'\"-_91éÉßİΣςǅ…»中½̸̱́̌\u0085\x00\x1c", " ", " ", " ", "\n", "\x0b", "'s", "n't", "The", "end", "<|endoftext|>", "<|ENDOFTEXT|>", "</w>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(5000)] + [None, "", "A", ",", "a,"]
    ids, first = words.encode(pa.array(texts), 2)
    for text, a, b in zip(texts, first, first[1:]):
        assert ids[a:b].tolist() == [*words.tokenizer.encode(text or "", add_special_tokens=False).ids, 2], text
