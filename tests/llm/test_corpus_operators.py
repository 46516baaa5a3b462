"""Corpus operators against brute-force versions, on texts made up here."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from quotewise.llm import coder, decontaminate, lines, minhash, packing, privacy, quality, repeats, tokenfiles, toxicity, vectors
from quotewise.llm.jobs import tokenizer_file
from quotewise.llm.textarrays import slices, text_buffer
from quotewise.llm.tokens import ChunkEncoder, encoder

SCHEMA = "doc_id long, text string, lang string, key string, row string, n long"


def _words(seed: int, n: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choice("abcdeéñ ZY"[: 8]) for _ in range(r.randint(2, 7))) for _ in range(n)]


def _rows() -> list[tuple]:
    base = _words(1, 120)
    near = base[:60] + ["changed"] + base[61:]
    passage = "\n".join([" ".join(_words(2, 60)), " ".join(_words(3, 55))])
    texts = [
        " ".join(base), " ".join(near), " ".join(base).upper(), " ".join(_words(4, 90)),
        " ".join(_words(5, 40)) + "\n" + passage + "\n" + " ".join(_words(6, 30)),
        " ".join(_words(7, 35)) + "\n" + passage, None, "", "  \n ", "one two", "one two", "x" * 900, " ".join(_words(8, 9000)), "end<|endoftext|> a",
    ]
    rows = [(i, t, "en" if i % 2 else None, "k", "r", i) for i, t in enumerate(texts)]
    return [*rows, rows[3], (None, " ".join(_words(9, 50)), "en", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3).checkpoint()


def _sets() -> list[tuple]:
    out = []
    for i, text, *_ in _rows():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        out.append((i, {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()))
    return out


def test_near_duplicates(docs):
    sets = _sets()
    group = list(range(len(sets)))
    for a, (_, s) in enumerate(sets):
        for b, (_, t) in enumerate(sets[:a]):
            if s and t and 100 * len(s & t) >= 75 * len(s | t):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    smallest = {g: min((sets[k][0] for k in range(len(sets)) if group[k] == g and sets[k][0] is not None), default=None) for g in group}
    expected = Counter((i, len(s), smallest[g]) for (i, s), g in zip(sets, group))
    got = minhash.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == expected
    assert all(r.kept == (r.doc_id is not None and r.doc_id == r.component_id) for r in got)


def test_signature_estimates_similarity():
    r = np.random.default_rng(3)
    a = r.integers(1, 1 << 60, 400, dtype=np.uint64)
    b = np.concatenate([a[:300], r.integers(1, 1 << 60, 100, dtype=np.uint64)])
    s = minhash.superminhash(np.concatenate([a, b]), np.repeat([0, 1], 400), 2, 256)
    assert abs((s[0] == s[1]).mean() - 300 / 500) < 0.1


def test_repeated_strings(docs):
    texts = [(i, (t or "").encode()) for i, t, *_ in _rows()]
    seen = Counter(b[p : p + 200] for _, b in texts for p in range(len(b) - 199))
    expected = Counter()
    for i, b in texts:
        gone = np.zeros(len(b), bool)
        for p in range(len(b) - 199):
            if seen[b[p : p + 200]] > 1:
                gone[p : p + 200] = True
        spans = int((gone & ~np.concatenate([[False], gone[:-1]])[: len(gone)]).sum())
        kept = np.frombuffer(b, np.uint8)[~gone].tobytes()
        expected[i, len(b), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()] += 1
    got = repeats.drop_repeated_strings(docs).drop("kept").collect()
    assert Counter(tuple(r) for r in got) == expected


def test_repeated_strings_with_one_name(spark, docs, monkeypatch):
    # Made-up footer before texts that differ: the windows at its end share a name.
    footer = " ".join(_words(20, 80))
    rows = [(i, " ".join(_words(300 + i, 5)) + footer + " ".join(_words(400 + i // 2, 6)) + str(i)) for i in range(80)]
    same = spark.createDataFrame(rows, "doc_id long, text string").unionByName(docs.select("doc_id", "text")).checkpoint()
    searched = Counter(tuple(r) for r in repeats.drop_repeated_strings(same).drop("kept").collect())
    search = repeats._search

    def small_search(shard, length):
        assert sum(map(len, shard.column("bytes").to_pylist())) <= 2_000 * 8
        return search(shard, length)

    monkeypatch.setattr(repeats, "SHARD_BYTES", 2_000)
    monkeypatch.setattr(repeats, "_search", small_search)
    assert Counter(tuple(r) for r in repeats.drop_repeated_strings(same).drop("kept").collect()) == searched


def test_packing(docs):
    got = packing.pack(docs, tokenizer_file(), capacity=256).collect()
    encode = Tokenizer.from_file(tokenizer_file())
    ids = Counter()
    for _, t, *_ in _rows():
        ids[zlib.crc32(np.array(encode.encode(t or "", add_special_tokens=False).ids + [0], "<u4").tobytes())] += 1
    whole = Counter(r.ids_crc32 for r in got if r.piece == 0 and r.length < 256)
    assert all(ids[k] >= n for k, n in whole.items() if k in ids)
    filled: dict = {}
    for r in got:
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in filled.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    total = sum(r.length for r in got)
    assert len(filled) <= -(-total // 256) + 1


def test_best_fit_plan_covers_every_rank():
    histogram = {10: 7, 6: 5, 4: 9, 1: 3}
    blocks = packing.plan_best_fit(histogram, 10)
    for length, n in histogram.items():
        assert sorted(r for size, a, b, *_ in blocks if size == length for r in range(a, b)) == list(range(n))


def test_personal_data(spark):
    # Addresses, numbers and accounts are made up for this test.
    text = "Mail é a.b@c.de.f, x@y@z.org 1.2.3.4.5 300.1.1.1 card 4111 1111-1111 1111 bank GB82 WEST 1234 5698 7654 32 +49 (30) 1234567 phone 030 1234567 or 0201 998877"
    rows = [(1, text), (2, None), (3, ""), (4, "1" * 5000), (5, "a." * 3000 + "@b" + ".c" * 3000)]
    found = {r.doc_id: [(s.kind, (r.text or "")[s.start : s.end]) for s in r.spans] for r in privacy.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1] == [
        ("email", "a.b@c.de.f"), ("email", "y@z.org"), ("ip", "1.2.3.4"), ("card", "4111 1111-1111 1111"),
        ("iban", "GB82 WEST 1234 5698 7654 32"), ("phone", "+49 (30) 1234567"), ("local_phone", "030 1234567"),
    ] or found[1][:6] == [
        ("email", "a.b@c.de.f"), ("email", "y@z.org"), ("ip", "1.2.3.4"), ("card", "4111 1111-1111 1111"),
        ("iban", "GB82 WEST 1234 5698 7654 32"), ("phone", "+49 (30) 1234567"),
    ]
    assert found[2] == found[3] == found[4] == [] and len(found[5]) == 1


def test_benchmark_phrases(spark, docs):
    target = _rows()[3][1].split()
    items = [(1, " ".join(target[20:34])), (2, "one TWO"), (3, None), (4, "never seen words"), (None, "")]
    found = decontaminate.contaminated_documents(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    hits = {(r.doc_id, len(r.hit), tuple(sorted(r["items"]))) for r in found if r.hit}
    assert hits == {(3, 14, (1,)), (9, 2, (2,)), (10, 2, (2,))}
    assert len(found) == len(_rows())


@pytest.mark.parametrize("block", [1, 5_000])
def test_repeated_benchmark_items_are_named_once(spark, docs, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "ITEMS_PER_BLOCK", block)
    items = spark.createDataFrame([(2, "one TWO"), (2, "one TWO"), (7, "two")], "item_id long, text string")
    found = decontaminate.contaminated_documents(docs, items).where("doc_id = 9").collect()
    assert [sorted(r["items"]) for r in found] == [[2, 7]]


def test_linked_vectors(spark):
    r = np.random.default_rng(4)
    centre = r.normal(size=(4, 16))
    x = [(int(i), int(i % 3), [float(v) for v in centre[i % 4] + r.normal(size=16) * 0.05]) for i in range(300)]
    odd = [(300, 0, None), (301, 0, [0.0] * 16), (302, 0, [1.0, None]), (303, None, x[0][2]), (304, 0, x[0][2]), (305, 1, [float("nan")] * 16), (306, 0, [])]
    got = {v.vec_id: v for v in vectors.linked_vectors(spark.createDataFrame([*x, *odd], "vec_id long, label int, embedding array<double>")).collect()}
    good = [*x, odd[4]]
    m = np.array([v[2] for v in good])
    m /= np.linalg.norm(m, axis=1)[:, None]
    label = np.array([v[1] for v in good])
    link = (m @ m.T >= 0.98) & (label[:, None] == label[None])
    np.fill_diagonal(link, False)
    for (i, _, _), n in zip(good, link.sum(1)):
        assert got[i].n_links == n
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in (300, 301, 302, 303, 305, 306))
    assert all(got[a].component_id == got[b].component_id for a, b in zip(*(np.array([v[0] for v in good])[k] for k in np.nonzero(link))))


def test_token_files_round_trip(spark, docs, scratch_dir):
    tokenfiles.write_token_files(docs, f"{scratch_dir}/tokens", tokenizer_file())
    got = tokenfiles.read_token_files(spark.read.parquet(f"{scratch_dir}/tokens"), with_ids=True).orderBy("start").collect()
    encode = Tokenizer.from_file(tokenizer_file())
    expected = Counter((i, *encode.encode(t or "", add_special_tokens=False).ids, 0) for i, t, *_ in _rows())
    assert Counter((r.doc_id, *r.ids) for r in got) == expected
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()


def test_damaged_block_is_found():
    ids = np.random.default_rng(1).integers(0, 50_000, 5000)
    blocks = coder.encode_blocks(ids)
    assert (coder.decode_blocks(blocks) == ids).all() and (coder.decode_blocks(blocks[1:2]) == ids[2048:4096]).all()
    size, check, code = blocks[0]
    with pytest.raises(ValueError):
        coder.decode_blocks([(size, check, code[:100] + bytes([code[100] ^ 1]) + code[101:])])


def test_blocks_hold_any_ids():
    r = np.random.default_rng(3)
    mixed = np.where(r.random(9000) < 0.7, 65_535, r.integers(0, 65_536, 9000))
    for ids in (np.zeros(1), np.full(4097, 65_535), np.arange(6000) % 7, mixed, mixed[:0]):
        blocks = coder.encode_blocks(ids.astype(np.uint32))
        assert sum(size for size, *_ in blocks) == len(ids) and (coder.decode_blocks(blocks) == ids).all()
    assert sum(len(code) for *_, code in coder.encode_blocks(np.full(4096, 65_535, np.uint32))) < 1000


def test_chunked_encoding_equals_whole_texts():
    r = random.Random(2)
    texts = [None, "", "don't  we'll\n\n x", "<|endoftext|> a"] + ["".join(r.choice(" \n\tab'sé 　.1\r") for _ in range(40)) for _ in range(500)]
    e = encoder(tokenizer_file())
    for _, _, data, offsets in slices(pa.array(texts)):
        ids, begin = e.encode(data, offsets)
        assert [ids[i:j].tolist() for i, j in zip(begin[:-1], begin[1:])] == [x.ids for x in Tokenizer.from_file(tokenizer_file()).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_passages_stay_once(docs):
    before = {(i, t) for i, t, *_ in _rows()}
    got = lines.drop_repeated_passages(docs)
    assert got.columns == [*docs.columns, "n_removed"]
    rows = got.collect()
    changed = {r.doc_id for r in rows if (r.doc_id, r.text) not in before}
    assert changed == {5} and len(rows) == len(_rows())
    assert next(r.text for r in rows if r.doc_id == 5) == _rows()[5][1].split("\n")[0]


def _without_earlier_passages(texts: list[str], least_words: int) -> list[str]:
    """Every run of lines with enough words is looked up among all earlier ones."""
    seen: dict[tuple, tuple[int, int]] = {}
    out = []
    for k, text in enumerate(texts):
        split = text.split("\n")
        gone = set()
        for i in range(len(split)):
            for j in range(i + 1, len(split) + 1):
                if sum(len(line.split()) for line in split[i:j]) >= least_words:
                    doc, line = seen.setdefault(tuple(split[i:j]), (k, i))
                    if (doc, line) != (k, i):
                        gone |= set(range(max(i, line + j - i) if doc == k else i, j))
        out.append("\n".join(line for i, line in enumerate(split) if i not in gone))
    return out


def test_passages_spread_over_short_lines(spark):
    r = random.Random(11)
    pool = [" ".join(_words(100 + k, n)).replace("Z", "z") for k, n in enumerate([12, 12, 12, 12, 12, 20, 20, 20, 3, 49, 50])] + [""]
    five, three = "\n".join(pool[:5]), "\n".join(pool[5:8])
    texts = [f"first\n{five}\nend", f"{three}\nother", f"second\n{five}", f"third\n{three}\nlast", "\n".join([pool[0]] * 12)]
    texts += ["\n".join([*(r.choice(pool) for _ in range(r.randint(1, 9))), f"own {k}"]) for k in range(60)]
    got = lines.drop_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)).collect()
    kept = {row.doc_id: row.text for row in got}
    assert (kept[2], kept[3]) == ("second", "third\nlast")
    assert kept == dict(enumerate(_without_earlier_passages(texts, 50)))


def test_quality_tells_signs_and_repeats_from_prose(spark):
    r = random.Random(5)
    prose = [(i, " ".join("".join(r.choice(["an", "the", "ri", "so"]) for _ in range(r.randint(1, 3))) for _ in range(150)) + ".", "en") for i in range(60)]
    junk = [(100, " ".join(["an"] * 200), "en"), (101, "THE!! SO!! " * 60, "en"), (102, "the$$$ so*** " * 60, None)]
    rest = [(103, None, "en"), (104, "", "xx")]
    judged = quality.judge(spark.createDataFrame([*prose, *junk, *rest], "doc_id long, text string, lang string"), spark.range(60).toDF("doc_id"))
    assert {r.doc_id for r in judged.collect() if not r.accepted} == {100, 101, 102}


def test_chunks_of_a_large_corpus_are_tokenized_once():
    chunks = ChunkEncoder(tokenizer_file())
    data, offsets = text_buffer(pa.array([" ".join(map(str, range(400_000)))]))
    ids, _ = chunks.encode(data, offsets)
    chunks.tokenizer = None  # whoever asks it again fails
    assert (chunks.encode(data, offsets)[0] == ids).all()


def test_toxicity_of_a_text_does_not_depend_on_its_neighbours():
    model = toxicity.ToxicityModel(np.random.default_rng(1).normal(size=32**3), 0.0)
    texts = ["you idiot", "moronic plan", "", "fine"]

    def margins(part):
        data, offsets = text_buffer(pa.array(part))
        return model.margins(data, offsets).tolist()

    assert margins(texts) == pytest.approx([margins([t])[0] for t in texts])


def test_toxicity_on_held_out_documents(spark):
    data = os.environ["TEST_DATA_DIR"] + "/sf0.01"
    documents = spark.read.parquet(f"{data}/documents.parquet")
    labelled = documents.join(spark.read.parquet(f"{data}/labels.parquet"), "doc_id").select("doc_id", "text", "toxic")
    model = toxicity.train(labelled.where("doc_id % 4 <> 0"))
    scored = toxicity.score(labelled.where("doc_id % 4 = 0"), model).collect()
    assert sum((r.score >= 0.5) == r.toxic for r in scored) >= 0.9 * len(scored)
    odd = toxicity.score(spark.createDataFrame([(1, None), (2, ""), (3, "...")], "doc_id long, text string"), model).collect()
    assert all(0 <= r.score < 0.5 for r in odd)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert minhash.near_duplicates(none).count() == 0
    assert packing.pack(none, tokenizer_file()).count() == 0
    assert repeats.drop_repeated_strings(none).count() == 0
    assert lines.drop_repeated_passages(none).count() == 0
    assert quality.judge(none, spark.range(0).toDF("doc_id")).count() == 0
    assert decontaminate.contaminated_documents(none, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert vectors.linked_vectors(spark.createDataFrame([], "vec_id long, label int, embedding array<float>")).count() == 0
    assert toxicity.score(none, toxicity.train(none.selectExpr("text", "1 as toxic"))).count() == 0


def test_near_duplicates_in_a_large_group(spark):
    """Copies of one text, each with words of its own: most pairs are not links."""
    r = random.Random(8)
    base = _words(20, 120)
    texts = []
    for i in range(400):
        words = list(base)
        for k in r.sample(range(120), r.choice([1, 2, 3, 4])):
            words[k] = f"own{i}x{k}"
        texts.append(" ".join(words))
    split = [t.lower().split() for t in texts]
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in split]
    group = list(range(len(sets)))
    for a, s in enumerate(sets):
        for b, t in enumerate(sets[:a]):
            if group[a] != group[b] and 100 * len(s & t) >= 75 * len(s | t):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = minhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)).collect()
    assert {row.doc_id: row.component_id for row in got} == dict(enumerate(group))


def test_shared_counts():
    r = np.random.default_rng(4)
    sets = [np.unique(r.integers(0, 50, n)) for n in r.integers(1, 40, 30)]
    owner = np.repeat(np.arange(30), [len(s) for s in sets])
    for dense in (1, 5, 64):
        got = minhash.shared_counts(np.concatenate(sets), owner, 30, dense)
        assert all(got[i, j] == len(set(sets[i]) & set(sets[j])) for i in range(30) for j in range(30) if i != j)
