"""Best-fit packing, filter interactions and periodic runs against plain Python.

All texts are made up for the tests.
"""

import os
import re
from collections import defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from carepulse.llm import best_fit, filter_audit, periodic_runs
from carepulse.llm.tokens import WordTokenizer

# Columns beside doc_id and text share names with the operators' own.
SCHEMA = "doc_id long, text string, lang string, runs string, ids string, digest string, first string"
ODD = ["", "   \n\t ", None, "one", "a b <|endoftext|> c", " two  spaces\n and\tmore ", "don't 12½ Ärger İ naïve — “so”", "\0 x\ry", "漢字 。　かな é é", "x\u0085 y  z", "word " * 6000, "Σ ΑΣ"]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def frame(spark, texts, langs=("en", None)):
    return spark.createDataFrame([(k, t, langs[k % len(langs)], "r", "i", "d", "f") for k, t in enumerate(texts)], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_tokenizer_gives_the_ids_of_whole_texts(name):
    rng = np.random.default_rng(5)
    pieces = ["a", " ", " ", " ", "  ", "\n", "\r", "\t", "\x1c", "\u0085", "　", "é", "é", "—", "’s", "'s", " the", " of", "İ", "ß", "漢", "\0", "7", "B.", "<|", "|>"]
    texts = ODD + ["".join(rng.choice(pieces, rng.integers(1, 14))) for _ in range(5000)]
    own = Tokenizer.from_file(vocabulary(name))
    want = [own.encode(t or "", add_special_tokens=False).ids for t in texts]
    tokenizer = WordTokenizer(vocabulary(name))
    for _ in range(2):  # the second time from memory
        assert [x.tolist() for x in tokenizer.encode(pa.array(texts))] == want


def test_best_fit_packing(spark):
    texts = ODD + ["word " * k for k in range(40)] + ["one"]
    rows = best_fit.pack_best_fit(frame(spark, texts).repartition(2), vocabulary("word_bpe_49k.json"), length=64).collect()
    own = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.piece, r.offset)):
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sum(sequences[r.sequence_id])
        sequences[r.sequence_id].append(len(r.ids) // 4)
    for k, text in enumerate(texts):
        ids = [*own.encode(text or "", add_special_tokens=False).ids, 0]
        assert pieces[k] == [(a, ids[a : a + 64]) for a in range(0, len(ids), 64)]
    assert max(map(sum, sequences.values())) <= 64
    assert best_fit.pack_best_fit(frame(spark, []), vocabulary("word_bpe_49k.json")).count() == 0


def test_best_fit_takes_the_tightest_place_and_closes_the_fullest():
    packer = best_fit.BestFitPacker(10, 2)
    place = lambda doc, size: [(r[0], r[4]) for r in packer.place((doc, 0, 0, np.zeros(size, np.uint32)))]
    assert place(1, 6) == place(2, 7) == []
    assert place(3, 3) == [(2, 0), (3, 0)]  # fits both, and fills the second
    assert place(4, 8) == []
    assert place(5, 5) == [(4, 1)]  # fits none; of two open ones, the fullest closes
    assert place(6, 10) == [(6, 2)]
    assert sorted(r[0] for r in packer.finish()) == [1, 5]
    assert packer.spaces == 0


def test_best_fit_wastes_little(spark):
    sizes = np.random.default_rng(3).integers(1, 300, 4000)
    packer = best_fit.BestFitPacker(1024, 256)
    rows = [r for k, n in enumerate(sizes) for r in packer.place((k, 0, 0, np.zeros(n, np.uint32)))] + list(packer.finish())
    assert sorted(r[0] for r in rows) == list(range(4000))
    assert packer.next_id <= 1.01 * sizes.sum() / 1024 + 1


def test_filter_audit(spark):
    plain = " ".join(f"w{k}" for k in range(250))
    texts = [plain, plain, plain + " #", "A" + plain, "word " * 300, "word " * 300, "", None, "SHOUT " * 9, "few words", "few words", plain.upper(), "$ " + plain.upper()] * 2
    failures = filter_audit.text_failures(frame(spark, texts, ("en", None, ""))).cache()
    want, seen = {}, set()
    for k, t in enumerate(texts):
        t = t or ""
        w = words(t)
        want[k] = (["en", "", ""][k % 3], len(w) < 200, 100 * len(set(w)) < 50 * len(w), 100 * len(re.findall("[A-Z]", t)) > 3 * len(t), bool(re.search(r"[#$%&*|]", t)), t in seen)
        seen.add(t)
    assert {r[0]: tuple(r)[1:] for r in failures.collect()} == want

    marked = failures.selectExpr("*", "if(doc_id % 4 = 0, null, doc_id % 3 = 0) odd")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit_filters(marked, "ABCDE", ["odd"]).collect()}
    assert len(got) == 2 * 120 * 5
    for part in ("en", ""):
        docs = [({f for f, bad in zip("ABCDE", v[1:], strict=True) if bad}, k % 3 == 0 and k % 4 > 0) for k, v in want.items() if v[0] == part]
        removed = {}
        for order in permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                removed["".join(order), step] = len(gone)
                row = got[part, "".join(order), step]
                assert row[:5] == (len(left), len(gone), sum(f in d[0] for d in docs) - len(gone), sum(d[0] == {f} for d in docs), sum(d[1] for d in gone))
        for (order, step), row in ((k[1:], v) for k, v in got.items() if k[0] == part):
            assert row[5] == sum(n for (o, s), n in removed.items() if o[s - 1] == order[step - 1])


def test_filter_audit_of_no_documents(spark):
    assert filter_audit.audit_filters(filter_audit.text_failures(frame(spark, [])), "ABCDE").count() == 0


def brute_force_runs(w):
    best = {}
    for q in range(1, len(w) // 4 + 1):
        start = None
        for k in range(len(w) - q + 1):
            equal = k < len(w) - q and w[k] == w[k + q]
            if equal and start is None:
                start = k
            elif not equal and start is not None:
                if k - start + q >= max(6, 4 * q):
                    best.setdefault((start, k - start + q), q)
                start = None
    return sorted((s, n, q) for (s, n), q in best.items())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.tuples(st.text("ab", min_size=1, max_size=5), st.integers(1, 9)), max_size=5), min_size=1, max_size=4))
def test_runs_of_many_texts_at_once(plan):
    texts = ["".join(part * times for part, times in text) for text in plan]
    word = np.array([ord(c) for c in "".join(texts)], np.uint64)
    doc = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    before = np.cumsum([0, *map(len, texts)])
    got = [r for r in zip(*(x.tolist() for x in periodic_runs.find_runs(word, doc)), strict=True) if r[1] >= max(6, 4 * r[2])]
    assert sorted(got) == [(s + int(b), n, q) for t, b in zip(texts, before, strict=False) for s, n, q in brute_force_runs(t)]


def test_periodic_runs(spark):
    texts = [*ODD, "go " * 5, "go " * 6, " so  it\ngoes and so it goes and so it goes and so it goes and then", "a b " * 9 + "x " * 7 + "b a " * 9, "a b " * 9]
    rows = {r.doc_id: r for r in periodic_runs.periodic_runs(frame(spark, texts).repartition(2)).collect()}
    for k, text in enumerate(texts):
        w, runs = words(text), brute_force_runs(words(text)) if len(text or "") < 9999 else [(0, 6000, 1)]
        assert [tuple(r) for r in rows[k].runs] == runs
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert rows[k].collapsed == " ".join(x for i, x in enumerate(w) if i not in dropped)
    summary = {r.doc_id: r for r in periodic_runs.run_summary(periodic_runs.periodic_runs(frame(spark, texts))).collect()}
    assert tuple(summary[15])[1:6] == (3, 0, 18, 2, 9000)
    assert tuple(summary[0])[1:6] == (0, None, None, None, None)
    assert periodic_runs.periodic_runs(frame(spark, [])).count() == 0
