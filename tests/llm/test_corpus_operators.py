"""Corpus operators against brute force, round trips and held-out labels, on small made-up rows."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm import (language_model, main_text, mixing, neighbours, packing, queries, repetition,
                         token_counts, toxicity, warc)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, n_chars long, kept string, size int"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: near and exact copies, repeats, nulls, empty and odd texts, a long one, clashing columns."""
    pick = random.Random(5)
    words = [a + b for a in "ba ke li mo nu sa té".split() for b in "da ri po xu lé, Ta".split()]
    rows = []
    for i in range(160):
        text = [pick.choice(words) for _ in range(pick.choice([3, 8, 60, 90, 300]))]
        rows.append((i, " ".join(text)))
        if i % 4 == 0 and len(text) > 50:
            for copy in range(pick.choice([1, 2, 5])):
                other = list(text)
                for _ in range(pick.choice([0, 1, 2, 3])):
                    other[pick.randrange(len(other))] = pick.choice(words)
                rows.append((1000 + 10 * i + copy, " ".join(other).upper() if copy == 1 else "\n".join(other)))
    rows += [(5000, None), (5001, ""), (5002, " \n\t"), (5003, "one"), (5004, "ONE"), (5005, "x\x85y   <|endoftext|> é́"),
             (5006, rows[0][1]), (5006, rows[0][1]), (None, "no id here"), (5007, " ".join(pick.choice(words) for _ in range(30000))),
             (5008, ("again and again " * 40).strip()), (5009, "line of words\n" * 30)]
    full = [(i, t, None if n % 17 == 0 else f"s{n % 3}" if n % 2 else "s0", len(t or ""), "?", 7) for n, (i, t) in enumerate(rows)]
    return spark.createDataFrame(full, DOCS).repartition(3).cache()


def shingle_set(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_repetition_counts_equal_a_plain_count(docs):
    texts = [r.text for r in docs.where("doc_id != 5007 or doc_id is null").collect()]
    got = repetition.measured(pa.array(texts))
    for k, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = collections.defaultdict(list)
        for i in range(len(words) - 2):
            windows[tuple(words[i:i + 3])].append(i)
        repeated, passages, longest = set(), set(), 0
        for places in windows.values():
            for n, b in enumerate(places):
                for a in places[:n]:
                    size = next((s for s in range(len(words) - b) if words[a + s] != words[b + s]), len(words) - b)
                    repeated |= {a, a + 1, a + 2, b, b + 1, b + 2}
                    longest = max(longest, size)
                    if size >= repetition.PASSAGE_WORDS:
                        passages |= set(range(a, a + size)) | set(range(b, b + size))
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        assert [got[c][k] for c in list(got)[:7]] == [
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated), len(passages), longest]
        assert got["base_failed"][k] == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_packing_places_every_token_once_with_little_padding(docs):
    path = queries.tokenizer_file(queries.TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    want = collections.Counter()
    for r in docs.collect():
        want[(r.doc_id, tuple(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + (2,))] += 1
    pieces = packing.packed_pieces(docs, path, with_ids=True).collect()
    sequences, parts = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        assert zlib.crc32(np.array(p.ids, dtype="<u4").tobytes()) == p.ids_crc32 and len(p.ids) == p.length
        sequences[p.sequence_id].append(p)
        parts[(p.doc_id, p.doc_tokens)].append(p)
    assert sum(p.length for p in pieces) == sum(len(ids) * n for (_, ids), n in want.items())
    for (doc_id, ids), n in want.items():
        if n == 1:
            own = sorted(parts[(doc_id, len(ids))], key=lambda p: p.start)
            assert tuple(i for p in own for i in p.ids) == ids
    for own in sequences.values():
        ends = np.cumsum([0, *(p.length for p in sorted(own, key=lambda p: p.offset))])
        assert sorted(p.offset for p in own) == ends[:-1].tolist() and ends[-1] <= 4096
    padded = packing.token_sequences(docs, path).select(F.size("ids").alias("n")).collect()
    assert all(r.n & (r.n - 1) == 0 for r in padded)
    assert sum(r.n for r in padded) < 1.01 * sum(p.length for p in pieces)


def test_subset_sums_fill_the_room_exactly_when_some_set_does():
    pick = random.Random(3)
    for _ in range(200):
        counts = {pick.randint(1, 40): pick.randint(1, 3) for _ in range(5)}
        room, sums = pick.randint(1, 120), {0}
        for length, n in counts.items():
            sums |= {s + length * k for s in sums for k in range(n + 1)}
        used = packing.fill(room, counts)
        assert all(n <= counts[length] for length, n in used.items())
        assert sum(length * n for length, n in used.items()) == max(s for s in sums if s <= room)


def test_mix_meets_the_targets(docs):
    rows = mixing.mix(docs).collect()
    sizes = collections.Counter()
    for r in rows:
        sizes[r.source] += r.size
    names = sorted((s for s in sizes if s is not None)) + [None]
    weights = dict(zip(names, [5, 2, 1] * 9))
    total, target, free = 1.5 * sum(sizes.values()), {}, set(names)
    while True:
        share = {s: (total - sum(target.values())) * weights[s] / sum(weights[f] for f in free) for s in free}
        above = {s for s in free if share[s] > 2 * sizes[s]}
        target |= {s: 2 * sizes[s] for s in above}
        free -= above
        if not above:
            target |= share
            break
    taken = collections.Counter()
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size and r.source_size == sizes[r.source] and r.target == pytest.approx(target[r.source])
        taken[r.source] += r.taken
    assert all(abs(taken[s] - target[s]) < 3 for s in names)
    mixed = mixing.mixed_documents(docs)
    assert mixed.schema == docs.schema
    words = collections.Counter()
    for r in mixed.collect():
        words[r.source] += len(WORD.findall(r.text or ""))
    assert words == +taken or all(abs(words[s] - taken[s]) < 3 for s in names)
    assert sorted(mixing.mix(docs.repartition(5)).collect(), key=repr) == sorted(rows, key=repr)


def test_toxic_documents_are_found_from_held_out_labels(spark):
    """Made-up prose in which made-up insults mark toxic documents."""
    pick = random.Random(1)
    word = lambda: "".join(pick.choice(["ba", "ke", "li", "mo", "nu"]) for _ in range(pick.randint(1, 4)))
    rows, labels = [], []
    for i in range(600):
        text, toxic = [word() for _ in range(80)], i % 4 == 0
        for _ in range(4 * toxic):
            text.insert(pick.randrange(80), pick.choice(["zarg!", "Vexxo", "grukk,"]))
        rows.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame([*rows, (900, None), (901, ""), (None, "zarg é zarg vexxo")], "doc_id long, text string")
    known = spark.createDataFrame([x for x in labels if x[0] % 5] + [(None, 1), (7, None)], "doc_id long, toxic int")
    field = toxicity.train(docs, known)
    got = {r.doc_id: r for r in toxicity.score(docs, field).collect()}
    assert all(got[i].predicted == toxic for i, toxic in labels if i % 5 == 0)
    assert got[900].predicted == got[901].predicted == 0 and got[None].predicted == 1
    assert [(s.start, s.end) for s in got[None].spans] == [(0, 4), (7, 17)]
    assert {r.doc_id for r in toxicity.clean_documents(docs, field).collect()} == {i for i, r in got.items() if not r.predicted}
    assert toxicity.train(docs, known.where("false")) is None
    assert all(r.score == 0 for r in toxicity.score(docs, None).collect())


def test_a_very_long_text_leaves_room_for_others_in_the_training_sample(spark, scratch):
    ids = spark.range(50).withColumnRenamed("id", "doc_id")
    longest = ids.orderBy(F.xxhash64("doc_id")).first().doc_id
    text = F.when(F.col("doc_id") == longest, F.expr("repeat('many words ', 1200000)")).otherwise("few words")
    sample = toxicity.training_sample(ids.withColumn("text", text), ids.withColumn("toxic", F.col("doc_id") % 2), scratch).collect()
    assert len(sample) == 50 and 30_000 < max(len(r.text) for r in sample) < 40_000


def test_marginals_equal_a_sum_over_all_state_sequences():
    pick = np.random.default_rng(0)
    energy, moves = pick.normal(0, 2, 8), pick.normal(0, 1, (2, 2))
    weight = np.zeros((8, 2))
    for states in np.ndindex(*[2] * 8):
        w = np.exp(sum(energy[t] for t in range(8) if states[t]) + sum(moves[states[t], states[t + 1]] for t in range(7) if t != 4))
        for t in range(8):
            weight[t, states[t]] += w
    opens = np.isin(np.arange(8), [0, 5])
    assert toxicity.marginals(energy, opens, moves) == pytest.approx(weight[:, 1] / weight.sum(axis=1))
    energy, opens = pick.normal(0, 2, 700), np.arange(700) % 90 == 0
    parts = [toxicity.marginals(energy[i:i + 90], opens[i:i + 90], moves) for i in range(0, 700, 90)]
    assert toxicity.marginals(energy, opens, moves) == pytest.approx(np.concatenate(parts))


def test_expected_transitions_equal_a_sum_over_all_state_sequences():
    pick = np.random.default_rng(3)
    energy, moves, opens = pick.normal(0, 2, 8), pick.normal(0, 1, (2, 2)), np.isin(np.arange(8), [0, 5])
    total, steps = 0, np.zeros((2, 2))
    for states in np.ndindex(*[2] * 8):
        inner = [(states[t], states[t + 1]) for t in range(7) if not opens[t + 1]]
        w = np.exp(sum(energy[t] for t in range(8) if states[t]) + sum(moves[step] for step in inner))
        total += w
        for step in inner:
            steps[step] += w
    found, expected = toxicity.expectations(energy, opens, moves)
    assert expected == pytest.approx(steps / total)
    assert found == pytest.approx(toxicity.marginals(energy, opens, moves))


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 300)
    monkeypatch.setattr(neighbours, "LEAF", 16)
    pick = np.random.default_rng(2)
    vectors = pick.normal(size=(900, 8)).round(1)
    vectors[100:400] = vectors[7]
    odd = [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] * 8), (2003, [None] + [1.0] * 7), (None, [1.0] * 8)]
    df = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(vectors)), *odd], "id long, vector array<double>")
    got = collections.defaultdict(list)
    for r in neighbours.nearest(df, df.where("id % 50 = 0")).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for q in range(0, 900, 50):
        scores = (unit @ unit[q]).round(12)
        scores[q] = -9
        assert got[q] == np.lexsort((np.arange(900), -scores))[:5].tolist()
    assert len(got) == 18 and neighbours.nearest(df.where("false"), df.where("false")).count() == 0


def test_archives_return_payloads_that_hold_records(spark, monkeypatch):
    """Made-up payloads built of magic lines, whole records and plain text, read in small splits."""
    pick = random.Random(2)
    record = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    bits = [warc.MAGIC, record, "\r\n\r\n", "é" * 7, "WARC/1.0", "\n", "x" * 50]
    rows = [(i, f"http://a.example/{i}", "".join(pick.choice(bits) for _ in range(pick.randint(0, 9)))) for i in range(400)]
    rows += [(500, None, None), (501, "u", rows[9][2]), (501, "u", rows[9][2])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        got = warc.archived_pages(pages).drop("url").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    equal = collections.defaultdict(list)
    for i, _, html in rows:
        equal[(html or "").encode()].append(i)
    want = [(i, len(b), hashlib.sha256(b).hexdigest(), *(("revisit", min(ids)) if len(b) >= 100 and i != min(ids) else ("response", None)))
            for b, ids in equal.items() for i in ids]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_main_text_leaves_out_the_page_around_the_article():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav>
      <header>Site name</header><div class="ad">Buy this now</div><div id=story><h2>A &amp; B</h2><div><p>First  long
      paragraph, with enough words to be text.<p>Second one,<br>with <a href=x>a link</a> and more words of text.</div>
      <div><p>Third paragraph that belongs to the article too.</p></div></div><div class="comments"><p>I like this very much,
      said a reader.</p></div><form>Name <input></form><script>var a = "<p>no</p>";</script><footer>&copy; us</footer></body>"""
    assert main_text.main_text(page) == (
        "A & B\nFirst long paragraph, with enough words to be text.\nSecond one, with a link and more words of text.\n"
        "Third paragraph that belongs to the article too.")
    assert [main_text.main_text(x) for x in (None, "", "<p", "<body></body>", "</div>x<b")][:2] == ["", ""]


def test_main_text_of_pages_without_links_leaves_out_unnamed_boxes():
    story = "<h1>Title</h1>" + "<p>A paragraph that is long enough to count as text.</p>" * 4
    text = "Title" + "\nA paragraph that is long enough to count as text." * 4
    box = "<div class=x7>Our shop closes early today.</div>"
    for page in (f"<article>{story}</article>{box}", f"{box}<div>{story}</div>"):
        assert main_text.main_text(f"<html><body>{page}</body></html>") == text
    assert main_text.main_text(f"<body>{box}<article>{story}</article><article>{story}</article></body>") == f"{text}\n{text}"
    assert main_text.main_text(f"<body>{box}<div><div>{story}</div><div>{story[:-57]}</div></div></body>").count("paragraph") == 7


def test_main_text_keeps_articles_inside_elements_named_like_furniture():
    story = "<h1>Title</h1>" + "<p>A paragraph that is long enough to count as text.</p>" * 4
    text = "Title" + "\nA paragraph that is long enough to count as text." * 4
    side = "<div class=sidebar>Old posts</div>"
    notes = "<div id=comments>" + "<p>A reader's opinion, which is about as long as the text.</p>" * 20 + "</div>"
    for wrapper in ("<div class='site has-sidebar'>", "<div class=content-sidebar-wrap>", "<form action=/>", "<x-app class=has-sidebar>",
                    "<div class=has-sidebar><form>"):
        for inner in (story, f"<article>{story}</article>", f"<div>{story}</div>{notes}"):
            assert main_text.main_text(f"<body><div><a href=/>Skip</a></div>{wrapper}{side}<div>{inner}</div></body>") == text, (wrapper, inner)
    assert main_text.main_text(f"<body><div>{story}</div>{notes}</body>") == text
    assert main_text.main_text(f"<body><article>{story}<h2 id=related-work>Related</h2><section id=search><p>How to search.</section>"
                               f"<div class=share>Share</div></article></body>") == f"{text}\nRelated\nHow to search."


def test_section_tokens_add_up_and_cross_by_majority(docs):
    path = queries.tokenizer_file(queries.BYTE_RANKS)
    encoding, _ = token_counts.byte_encoding(path)
    rows = collections.defaultdict(list)
    for r in token_counts.section_tokens(docs.dropDuplicates(["doc_id"]), path).collect():
        rows[r.doc_id].append(r)
    for r in docs.dropDuplicates(["doc_id"]).collect():
        own = sorted(rows[r.doc_id], key=lambda s: s.section)
        assert sum(s.n_tokens for s in own) == own[0].doc_tokens == len(encoding.encode_ordinary(r.text or ""))
        assert own[0].start == 0 and own[-1].end == len(r.text or "") and all(a.end == b.start for a, b in zip(own, own[1:]))
    # Tokens end at 2, 7 and 9, sections at 3 and 9: the second token has one byte in the first section, four in the other.
    assert token_counts.tokens_per_section(np.array([3, 9]), np.array([2, 7, 9])).tolist() == [1, 2]


def test_texts_like_the_target_score_lower(docs, spark):
    pick = random.Random(4)
    made = [(i, " ".join(pick.choice("red blue sun sea".split() if i % 2 else "tax law act sum".split()) for _ in range(40))) for i in range(80)]
    made_up = spark.createDataFrame([*made, (100, None), (101, "")], "doc_id long, text string")
    models = language_model.train(made_up, made_up.where("doc_id % 2 = 1 and doc_id < 40").select("doc_id"))
    scores = {r.doc_id: r.score for r in language_model.score(made_up, models).collect()}
    assert scores.pop(100) is None and scores.pop(101) is None
    assert max(s for i, s in scores.items() if i % 2) < min(s for i, s in scores.items() if i % 2 == 0)


def test_losses_equal_a_plain_count_also_for_rare_words(docs, spark, monkeypatch):
    """With a high limit for common terms, words and pairs that occur twice are found by the join."""
    monkeypatch.setattr(language_model, "COMMON_SHARE", 0.01)
    texts = {r.doc_id: re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "").split(" ") for r in docs.where("doc_id < 160").collect()}
    texts |= {7000: ["rare", "pair", "once"], 7001: ["rare", "pair"]}
    made_up = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    models = language_model.train(made_up, made_up.where("doc_id % 2 = 0").select("doc_id"))
    got = {r.doc_id: r for r in language_model.score(made_up, models).collect()}
    everywhere = collections.Counter(w for t in texts.values() for w in t)
    pairs = collections.Counter(p for t in texts.values() for p in zip(["", *t], t))
    known = {w for w, n in everywhere.items() if n > 1}
    for side, chosen in (("target_loss", [t for i, t in texts.items() if i % 2 == 0]), ("background_loss", list(texts.values()))):
        words = collections.Counter(w if w in known else None for t in chosen for w in t)
        first = collections.Counter(w for t in chosen for w in ["", *t])
        both = collections.Counter(p for t in chosen for p in zip(["", *t], t) if pairs[p] > 1)
        whole = words.total() + 0.5 * (len(known) + 1)
        for i, t in texts.items():
            losses = [-np.log(0.6 * (both[a, b] / first[a] if first[a] else 0) + 0.4 * (words[b if b in known else None] + 0.5) / whole)
                      for a, b in zip(["", *t], t)]
            assert got[i][side] == pytest.approx(np.mean(losses)), (side, i)


def test_texts_without_known_words_are_scored_beside_others(docs, spark):
    made_up = spark.createDataFrame([(1, "sun sea sun sea"), (2, "tax law tax law")], "doc_id long, text string")
    models = language_model.train(made_up, made_up.where("doc_id = 1"))
    unknown = spark.createDataFrame([(i, f"new{i} word{i}") for i in range(40)] + [(None, "sun sea"), (7, "sun sea")], made_up.schema)
    got = language_model.score(unknown, models).collect()
    assert len(got) == 42 and all(r.n_tokens == 2 and r.score is not None for r in got)
    assert len({round(r.score, 9) for r in got}) == 2 and sorted(got, key=lambda r: r.score)[0].score < 0


def test_training_leaves_no_shuffled_pairs_on_disk(spark):
    def shuffled():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        paths = [files.apply(i).getPath() for i in range(files.size())]
        return {path: os.path.getsize(path) for path in paths if path.endswith(".data") and os.path.exists(path)}

    pick = random.Random(8)
    made_up = spark.createDataFrame([(i, " ".join(f"w{pick.randrange(3000)}" for _ in range(2000))) for i in range(20)],
                                    "doc_id long, text string")
    before = shuffled()
    language_model.train(made_up, made_up.where("doc_id < 5"))
    assert sum(size for path, size in shuffled().items() if path not in before) < 20_000


def test_pipeline_keeps_one_row_of_each_group_whatever_the_ids(spark):
    import corpus_pipeline
    one, two, three = (" ".join(f"{name}{i}" for i in range(30)) for name in "abc")
    rows = [(1, one), (1, one), (None, two), (None, two), (5, one), (5, three), (7, None), (7, None)]
    left = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, left), key=repr) == sorted([(1, one), (None, two), (5, three), (7, None), (7, None)], key=repr)


def test_pipeline_keeps_further_columns_as_they_are(spark):
    import corpus_pipeline
    rows = [(1, "one two three", "X"), (2, "one two three", "Y"), (3, "other words here", None)]
    left = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string, _row string"), "")
    assert left.columns == ["doc_id", "text", "_row"] and sorted(map(tuple, left.collect())) == [rows[0], rows[2]]


def test_pipeline_runs_on_odd_tables(spark, odd_dir):
    import corpus_pipeline
    assert corpus_pipeline.run(spark, odd_dir).count() > 0
    assert os.path.basename(corpus_pipeline.__file__) == "corpus_pipeline.py"
