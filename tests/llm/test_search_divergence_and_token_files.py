"""Lexical search, source divergence and token files against plain Python, on small made-up rows."""

import math
import os
import random
import re
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from marquee.llm import divergence, search, token_files
from marquee.llm.encoding import WordEncoder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LETTERS = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LETTERS_AND_DIGITS = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, lang string, source string, term string, n long, rank int"
# Made up for the test: case, accents, punctuation and special tokens that are easy to cut wrongly.
ODD_TEXTS = ["don't <|endoftext|> x<|ENDOFTEXT|>y. a|b", "J̌ ǰ T̈. É é. é́", "12.5, 3rd. ×. ÷. ñ. Ñ!! ... ;;;;;;; a....... b\"\"", "'Twas I'LL we'd'",
             "İstanbul. ΣΑΣ. ß. x\x85y z\xa0w q　.", "naïve«.» „b”. 你好。", "́a ́. a.́ <| |>.", "a\x0b\x0c\x1c \x00.", "ſ. K. ﬁ. ǅ.", "", " \n", None]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, a hot source, nulls, odd texts, repeated and missing ids, clashing extra columns."""
    pick = random.Random(11)
    words = [a + b for a in "Ba ke li mo nu sa té 4x".split() for b in "da ri po xu lé, Ta 7".split()]
    rows = [(i, " ".join(pick.choices(words, k=pick.choice([1, 4, 30, 200])))) for i in range(150)]
    rows += [(200 + i, rows[i % 3][1] + " unlisted" * (i % 2)) for i in range(60)]
    rows += [(300 + i, text) for i, text in enumerate(ODD_TEXTS)]
    rows += [rows[5], rows[5], (None, rows[7][1]), (None, "bada keri"), (400, " ".join(pick.choices(words, k=20000)))]
    full = [(i, text, pick.choice(["en", "en", "", None, "x"]), "hot" if n % 3 else pick.choice(["a", "é", None, ""]), "?", 7, 7)
            for n, (i, text) in enumerate(rows)] + [(500, "alone here", "one", "s", "?", 7, 7)]
    return spark.createDataFrame(full, DOCS).repartition(3).cache()


def test_divergence_equals_a_plain_sum_over_all_terms(docs):
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), set()
    for row in docs.collect():
        lang, group, words = row.lang or "", (row.lang or "", row.source or ""), LETTERS.findall(lower(row.text))
        groups.add(group)
        counts[group].update(words)
        counts[lang].update(words)
        documents[lang].update(set(words))
    want = set()
    for lang, source in groups:
        terms = [t for t, n in documents[lang].items() if n >= 3]

        def shares(of):
            total = sum(counts[of][t] for t in terms) + len(terms)
            return {t: 1 + 10**9 * (counts[of][t] + 1) // total for t in terms}

        def part(p, q):
            return (p - q) ** 2 // q

        own, whole = shares((lang, source)), shares(lang)
        pairs = [(sum(part(own[t], shares((lang, other))[t]) for t in terms), other) for of, other in groups if of == lang and other != source]
        overused = [(part(own[t], whole[t]), t) for t in terms if counts[lang, source][t] and own[t] > whole[t]]
        for kind, found in (("pair", pairs), ("term", overused)):
            found.sort(key=lambda x: (-x[0], x[1].encode()))
            want |= {(lang, source, kind, item, value, n + 1) for n, (value, item) in enumerate(found[:200])}
    got = [tuple(r) for r in divergence.source_divergence(docs).collect()]
    assert len(got) == len(set(got)) and set(got) == want


@pytest.mark.parametrize("block_items", [5000, 2])
def test_search_equals_scoring_every_document(spark, docs, monkeypatch, block_items):
    monkeypatch.setattr(search, "BLOCK_ITEMS", block_items)
    items = [(1, "bada keri, 4X7"), (2, "Bada " * 50 + "tété téle sapo nuri moxu lipo"), (3, None), (4, "nowhere found"), (5, ""), (None, "KERI"),
             (6, "lixu"), (6, "bada"), (7, "unlisted")]
    bags = [(r.doc_id, Counter(LETTERS_AND_DIGITS.findall(lower(r.text)))) for r in docs.collect()]
    bags = [(i, bag) for i, bag in bags if bag]
    all_terms, held = sum(bag.total() for _, bag in bags), Counter(t for _, bag in bags for t in bag)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item] |= set(LETTERS_AND_DIGITS.findall(lower(text)))
    want = []
    for item, terms in wanted.items():
        scores = []
        for doc_id, bag in bags:
            m = 10 + 90 * bag.total() * len(bags) // all_terms
            score = sum(math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * held[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
                        for t in terms if t in bag)
            scores += [(-score, doc_id is not None, doc_id)] if score else []
        want += [(item, n + 1, doc_id, -score) for n, (score, _, doc_id) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:10])]
    found = search.search(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)


def test_word_encoder_gives_the_ids_of_the_tokenizer():
    tokenizer, encoder, pick = Tokenizer.from_file(TOKENIZER), WordEncoder(TOKENIZER), random.Random(3)
    letters = "aAbJjTé.É,;:!?\")'|<>«»ñ×÷́̌̈ \n\t\x85\xa0195½ßİſ’s t"
    texts = ODD_TEXTS + ["".join(pick.choices(letters, k=pick.choice([3, 10, 40]))) for _ in range(3000)]
    for _ in range(2):          # words met before come from memory
        assert [own.tolist() for own in encoder.encode_each(pa.array(texts, pa.string()))] == [
            tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_word_encoder_forgets_late_words_and_still_encodes_right(monkeypatch):
    monkeypatch.setattr("marquee.llm.encoding.KNOWN_WORDS", 400)
    monkeypatch.setattr("marquee.llm.encoding._AT_ONCE", 150)
    tokenizer, encoder, pick = Tokenizer.from_file(TOKENIZER), WordEncoder(TOKENIZER), random.Random(4)
    texts = [" ".join("".join(pick.choices("abcdé.", k=5)) for _ in range(300)) for _ in range(20)]
    assert [own.tolist() for own in encoder.encode_each(pa.array(texts))] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_ranks_of_every_size_survive_packing():
    pick = np.random.default_rng(1)
    for n in (0, 1, 3, 4, 5, 1000):
        ranks = (pick.integers(0, 1 << 32, n) >> pick.choice([0, 8, 16, 24, 31], n)).astype(np.uint32)
        control, data = token_files.pack_ranks(ranks)
        assert len(control) == -(-n // 4)
        assert (token_files.unpack_ranks(np.frombuffer(control, "u1"), np.frombuffer(data, "u1"), n) == ranks).all()


def test_token_files_hold_every_document_in_order(spark, docs, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 700)
    monkeypatch.setattr(token_files, "BLOCKS_PER_FILE", 2)
    token_files.write_token_files(docs, TOKENIZER, f"{scratch}/archive")
    got = token_files.read_token_files(spark, f"{scratch}/archive").orderBy("start").collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = sorted(((r.doc_id, tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2]) for r in docs.collect()), key=repr)
    assert sorted(((r.doc_id, r.ids) for r in got), key=repr) == want
    ids = [r.doc_id for r in got]
    assert ids == sorted(ids, key=lambda i: -1 if i is None else i)
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1].tolist()]
    assert all(r.ids_crc32 == zlib.crc32(struct.pack(f"<{len(r.ids)}I", *r.ids)) and r.n_tokens == len(r.ids) for r in got)


def test_empty_tables_give_no_rows(spark, docs, scratch):
    none, items = docs.limit(0), spark.createDataFrame([(1, "bada")], "item_id long, text string")
    assert divergence.source_divergence(none).count() == 0
    assert search.search(none, items).count() == 0 and search.search(docs, items.limit(0)).count() == 0
    token_files.write_token_files(none, TOKENIZER, f"{scratch}/archive")
    assert token_files.read_token_files(spark, f"{scratch}/archive").count() == 0
