"""Corpus operators against plain Python, on small rows made up for the tests."""

import json
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from carepulse.llm import decontamination, licenses, near_duplicates, packing, quality_classifier, quality_rules, repeated_passages, token_files, tool_calls, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, hub string, kept_ string"


def prose(seed: int, words: int) -> str:
    """Made-up prose: words of two to four syllables, in sentences."""
    rng = np.random.default_rng(seed)
    syllables = ["ra", "ten", "mi", "sol", "ko", "dar", "vel", "nu", "ist", "po", "que", "lam"]
    out = ["".join(rng.choice(syllables, rng.integers(2, 5))) for _ in range(words)]
    return " ".join(w + ("." if k % 11 == 10 else "") for k, w in enumerate(out))


def rows():
    base, passage = prose(1, 120), prose(2, 60)
    texts = [base, base, base.replace(" ra", " xx", 2), base.upper(), prose(3, 200) + "\n" + passage, passage + "\n" + prose(4, 90),
             None, "", "   \n\t ", "one", "one two", "One TWO", "a" * 350, "ab " * 200, "é ñ " * 80, "same line here\n" * 30,
             prose(5, 3000), "double  space \n odd space  end ", "<|endoftext|> in text"]
    return [(i * 3, t, "en" if i % 2 else None, f"s{i % 3}", "x", "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3, "doc_id")


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def word_list(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_near_duplicate_groups(docs, no_docs):
    sets = {}
    for doc, text, *_ in rows():
        w = word_list("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[doc] = {tuple(w[k : k + 2]) for k in range(len(w) - 1)} or ({tuple(w)} if w else set())
    root = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = near_duplicates.near_duplicate_groups(docs, width=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {d: (len(s), root[d], root[d] == d) for d, s in sets.items()}
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0


def test_short_texts_with_a_word_added(spark):
    # The pair of words that the longer text ends with also stands in a third text.
    texts = []
    for k in range(100):
        w = [f"w{k}x{j}" for j in range(9)]
        texts += [" ".join(w[:5]), " ".join(w[:6]), " ".join([*w[6:], w[4], w[5]])]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), width=2)
    assert {r.doc_id: r.component_id for r in got.collect()} == {k: k - (k % 3 == 1) for k in range(300)}


def test_large_group_of_edited_copies(spark):
    rng, base = np.random.default_rng(9), prose(7, 100).split()
    texts = []
    for _ in range(300):
        w = list(base)
        for k in rng.integers(0, 100, rng.integers(0, 12)):
            w[k] = f"new{rng.integers(1 << 30)}"
        texts.append(" ".join(w))
    sets = [set(zip(t.split(), t.split()[1:], strict=False)) for t in texts]
    root = list(range(300))
    links = [(a, b) for a in range(300) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    before = None
    while before != root:
        before = list(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), width=2)
    assert [r.component_id for r in got.orderBy("doc_id").collect()] == root


@pytest.mark.parametrize("length", [9, 100])
def test_repeated_passages(docs, no_docs, length):
    seen, want = set(), {}
    for doc, text, *_ in sorted(rows()):
        body = (text or "").encode()
        gone = bytearray(len(body))
        for k in range(len(body) - length + 1):
            if body[k : k + length] in seen:
                gone[k : k + length] = b"\1" * length
            seen.add(body[k : k + length])
        want[doc] = (bytes(c for c, g in zip(body, gone, strict=True) if not g), len(re.findall(b"\1+", gone)))
    got = repeated_passages.remove_repeated_passages(docs, length)
    assert got.columns == [*docs.columns, "kept", "n_removed", "n_spans"]
    assert {r.doc_id: (bytes(r.kept), r.n_spans) for r in got.collect()} == want
    assert repeated_passages.remove_repeated_passages(no_docs, length).count() == 0


def test_packing_round_trip(docs, no_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, pieces, sequences = Tokenizer.from_file(path), defaultdict(list), Counter()
    for r in packing.pack_documents(docs, path, length=256).orderBy("doc_id", "start").collect():
        ids = np.frombuffer(r.ids, "<u4")
        assert r.start == sum(map(len, pieces[r.doc_id]))
        pieces[r.doc_id].append(ids)
        sequences[r.sequence_id] += len(ids)
    for doc, text, *_ in rows():
        assert np.concatenate(pieces[doc]).tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    assert all(n & (n - 1) == 0 and n <= 256 for n in sequences.values())
    assert packing.pack_documents(no_docs, path).count() == 0


def test_benchmark_passages(spark, docs, no_docs):
    item = prose(20, 30)
    edited = item[:40] + "#" + item[42:90] + "zz" + item[90:]
    texts = [(1, f"{prose(21, 50)} {item.upper()} {prose(22, 9)}"), (2, prose(23, 80)), (3, prose(24, 40) + edited), (4, item[: len(item) // 2]), (5, None)]
    benchmark = spark.createDataFrame([(7, item), (7, item), (8, ""), (9, None), (None, item)], "item_id long, text string")
    got = decontamination.benchmark_passages(spark.createDataFrame(texts, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, 7), (3, 7)}
    assert {r.doc_id: r.edits for r in got}[1] == 0 and 3 <= {r.doc_id: r.edits for r in got}[3] <= 4
    assert decontamination.benchmark_passages(docs, benchmark.where("false")).count() == 0
    assert decontamination.benchmark_passages(no_docs, benchmark).count() == 0


def test_benchmark_passages_with_a_tenth_of_the_bytes_edited(spark):
    rng, texts, want = np.random.default_rng(31), [], set()
    items = [(k, prose(500 + k, 60)[:n]) for k, n in enumerate([24, 39, 57, 80, 100, 233, 233, 350])]
    for item, text in items:
        most = len(text) // 10
        spread = list(text)
        for k in np.linspace(0, len(text) - 1, most).astype(int):
            spread[k] = ("", "#", spread[k] + "#")[rng.integers(3)]
        for copy in (text, "".join(spread), text[most:], text[:-most]):
            want.add((len(texts), item))
            texts.append((len(texts), f"{prose(len(texts), 30)} = {copy} = {prose(900 + len(texts), 30)}"))
        # Twice as many edits are too many.
        texts.append((len(texts), "".join("#" if k % 5 == 0 else c for k, c in enumerate(text))))
    got = decontamination.benchmark_passages(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want
    assert all(r.edits <= len(items[r.item_id][1]) // 10 for r in got)


def test_quality_rules(docs, no_docs):
    got = {r.doc_id: r for r in quality_rules.quality_rules(docs).collect()}
    for doc, text, *_ in rows():
        w, lines = word_list(text), [x for x in (text or "").split("\n") if word_list(x)]
        five = Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        twice = {k + j for k in range(len(w) - 4) if five[tuple(w[k : k + 5])] > 1 for j in range(5)}
        r = got[doc]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(twice))
        assert r.base_failed == (len(w) < 10 or 100 * len(twice) > 20 * len(w)) and not (r.kept and r.base_failed)
    assert quality_rules.quality_rules(no_docs).count() == 0


# Opening articles of the Universal Declaration of Human Rights.
DECLARATION = {
    "en": "All human beings are born free and equal in dignity and rights. They are endowed with reason and conscience and should act towards one another in a spirit of brotherhood. Everyone is entitled to all the rights and freedoms set forth in this Declaration, without distinction of any kind, such as race, colour, sex, language, religion, political or other opinion, national or social origin, property, birth or other status. Everyone has the right to life, liberty and security of person. No one shall be held in slavery or servitude; slavery and the slave trade shall be prohibited in all their forms.",
    "de": "Alle Menschen sind frei und gleich an Würde und Rechten geboren. Sie sind mit Vernunft und Gewissen begabt und sollen einander im Geiste der Brüderlichkeit begegnen. Jeder hat Anspruch auf alle in dieser Erklärung verkündeten Rechte und Freiheiten, ohne irgendeinen Unterschied, etwa nach Rasse, Hautfarbe, Geschlecht, Sprache, Religion, politischer oder sonstiger Anschauung, nationaler oder sozialer Herkunft, Vermögen, Geburt oder sonstigem Stand. Jeder hat das Recht auf Leben, Freiheit und Sicherheit der Person.",
    "fr": "Tous les êtres humains naissent libres et égaux en dignité et en droits. Ils sont doués de raison et de conscience et doivent agir les uns envers les autres dans un esprit de fraternité. Chacun peut se prévaloir de tous les droits et de toutes les libertés proclamés dans la présente Déclaration, sans distinction aucune, notamment de race, de couleur, de sexe, de langue, de religion, d'opinion politique ou de toute autre opinion, d'origine nationale ou sociale, de fortune, de naissance ou de toute autre situation.",
    "es": "Todos los seres humanos nacen libres e iguales en dignidad y derechos y, dotados como están de razón y conciencia, deben comportarse fraternalmente los unos con los otros. Toda persona tiene todos los derechos y libertades proclamados en esta Declaración, sin distinción alguna de raza, color, sexo, idioma, religión, opinión política o de cualquier otra índole, origen nacional o social, posición económica, nacimiento o cualquier otra condición. Todo individuo tiene derecho a la vida, a la libertad y a la seguridad de su persona.",
    "pl": "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem i powinni postępować wobec innych w duchu braterstwa. Każdy człowiek posiada wszystkie prawa i wolności zawarte w niniejszej Deklaracji bez względu na różnice rasy, koloru, płci, języka, wyznania, poglądów politycznych i innych.",
    "vi": "Tất cả mọi người sinh ra đều được tự do và bình đẳng về nhân phẩm và quyền. Mọi con người đều được tạo hoá ban cho lý trí và lương tâm và cần phải đối xử với nhau trong tình bằng hữu.",
    "ru": "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью и должны поступать в отношении друг друга в духе братства. Каждый человек должен обладать всеми правами и всеми свободами, провозглашенными настоящей Декларацией, без какого бы то ни было различия.",
    "el": "Όλοι οι άνθρωποι γεννιούνται ελεύθεροι και ίσοι στην αξιοπρέπεια και τα δικαιώματα. Είναι προικισμένοι με λογική και συνείδηση, και οφείλουν να συμπεριφέρονται μεταξύ τους με πνεύμα αδελφοσύνης.",
    "ar": "يولد جميع الناس أحرارًا متساوين في الكرامة والحقوق. وقد وهبوا عقلًا وضميرًا وعليهم أن يعامل بعضهم بعضًا بروح الإخاء.",
    "he": "כל בני האדם נולדו בני חורין ושווים בערכם ובזכויותיהם. כולם חוננו בתבונה ובמצפון, לפיכך חובה עליהם לנהוג איש ברעהו ברוח של אחווה.",
    "hi": "सभी मनुष्यों को गौरव और अधिकारों के मामले में जन्मजात स्वतन्त्रता और समानता प्राप्त है। उन्हें बुद्धि और अन्तरात्मा की देन प्राप्त है और परस्पर उन्हें भाईचारे के भाव से बर्ताव करना चाहिए।",
    "bn": "সমস্ত মানুষ স্বাধীনভাবে সমান মর্যাদা এবং অধিকার নিয়ে জন্মগ্রহণ করে। তাঁদের বিবেক এবং বুদ্ধি আছে; সুতরাং সকলেরই একে অপরের প্রতি ভ্রাতৃত্বসুলভ মনোভাব নিয়ে আচরণ করা উচিত।",
    "ta": "மனிதப் பிறிவியினர் சகலரும் சுதந்திரமாகவே பிறக்கின்றனர்; அவர்கள் மதிப்பிலும் உரிமைகளிலும் சமமானவர்கள். அவர்கள் நியாயத்தையும் மனச்சாட்சியையும் இயற்பண்பாகப் பெற்றவர்கள். அவர்கள் ஒருவருடனொருவர் சகோதர உணர்வுப் பாங்கில் நடந்துகொள்ளல் வேண்டும்.",
    "ka": "ყველა ადამიანი იბადება თავისუფალი და თანასწორი თავისი ღირსებითა და უფლებებით. მათ მინიჭებული აქვთ გონება და სინდისი და ერთმანეთის მიმართ უნდა იქცეოდნენ ძმობის სულისკვეთებით.",
    "hy": "Բոլոր մարդիկ ծնվում են ազատ ու հավասար իրենց արժանապատվությամբ ու իրավունքներով։ Նրանք ունեն բանականություն ու խիղճ և միմյանց պետք է եղբայրաբար վերաբերվեն։",
    "ko": "모든 인간은 태어날 때부터 자유로우며 그 존엄과 권리에 있어 동등하다. 인간은 천부적으로 이성과 양심을 부여받았으며 서로 형제애의 정신으로 행동하여야 한다. 모든 사람은 인종, 피부색, 성, 언어, 종교 등 어떠한 종류의 차별이 없이, 이 선언에 규정된 모든 권리와 자유를 향유할 자격이 있다.",
    "am": "የሰው ልጅ ሁሉ ሲወለድ ነጻና በክብርና በመብትም እኩልነት ያለው ነው። የተፈጥሮ ማስተዋልና ሕሊና ስላለው አንዱ ሌላውን በወንድማማችነት መንፈስ መመልከት ይገባዋል።",
}


def test_quality_rules_keep_real_prose_of_any_script(spark):
    texts = [(k, text, lang) for k, (lang, text) in enumerate(DECLARATION.items())]
    # Made-up junk: letters of many scripts at random, symbols, one letter repeated, Greek under an English label.
    rng = np.random.default_rng(8)
    mixed = " ".join("".join(map(chr, rng.choice([*range(0x3B1, 0x3C9), *range(0x5D0, 0x5EA), *range(0x10D0, 0x10F0), *range(0x531, 0x556)], 6))) for _ in range(40))
    junk = [mixed, " ".join("".join(map(chr, rng.integers(0x1F300, 0x1F5FF, 4))) for _ in range(40)), " ".join("α" * k for k in range(3, 30))]
    texts += [(100 + k, text, None) for k, text in enumerate(junk)] + [(110, DECLARATION["el"], "en")]
    got = quality_rules.quality_rules(spark.createDataFrame(texts, "doc_id long, text string, lang string")).collect()
    assert all(r.n_tokens >= 100 for r in got)
    assert {r.doc_id for r in got if r.kept} == set(range(len(DECLARATION)))


def test_quality_rules_judge_short_texts(spark):
    real = [(k, " ".join(text.split()[:14]), lang) for k, (lang, text) in enumerate(DECLARATION.items())]
    # Made-up junk of ten words and more: symbols that fall back to bytes, and letters of a script unlike the label's.
    junk = [(100, " ".join(chr(0x1F300 + 7 * k) for k in range(14)), None), (101, " ".join(chr(0x16A0 + k) for k in range(12)), "en"), (102, " ".join(DECLARATION["ka"].split()[:10]), "en")]
    got = quality_rules.quality_rules(spark.createDataFrame(real + junk, "doc_id long, text string, lang string")).collect()
    assert all(r.n_tokens < 100 for r in got if r.doc_id >= 100) and not any(r.base_failed for r in got)
    assert {r.doc_id for r in got if r.kept} == set(range(len(real)))


def _accuracy(scores, truth):
    return np.mean([(r.score >= 0.7) == truth[r.doc_id] for r in scores.collect()])


def test_toxicity_on_held_out_texts(spark):
    rng, bad = np.random.default_rng(3), ["grobnak", "skarzul", "vrixem"]  # made-up insults
    texts = []
    for k in range(400):
        w = prose(1000 + k, 80).split()
        if k % 4 == 0:
            for _ in range(4):
                w.insert(int(rng.integers(80)), str(rng.choice(bad)))
        texts.append((k, " ".join(w), int(k % 4 == 0)))
    known = spark.createDataFrame(texts[:280] + [(-3, None, 1)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(known, known.drop("text").union(spark.createDataFrame([(-4, None), (None, 1)], "doc_id long, toxic int")))
    held = spark.createDataFrame([t[:2] for t in texts[280:]] + [(-1, None), (-2, "")], "doc_id long, text string")
    assert _accuracy(toxicity.score_toxicity(held, model), {-1: False, -2: False} | {k: bool(y) for k, _, y in texts}) > 0.95


def test_toxicity_without_rows(docs, no_docs):
    labels = no_docs.selectExpr("doc_id", "1 toxic")
    model = toxicity.fit_toxicity(docs, labels)
    assert all(r.score < 0.7 for r in toxicity.score_toxicity(docs, model).collect())
    assert toxicity.score_toxicity(no_docs, toxicity.fit_toxicity(no_docs, labels)).count() == 0


def test_quality_classifier_on_held_out_texts(spark):
    texts = [(k, prose(k, 90) if k % 3 else "!! ".join(prose(k, 9).upper().split() * 10), int(k % 3 > 0)) for k in range(300)]
    statistics = quality_classifier.document_statistics(spark.createDataFrame([t[:2] for t in texts] + [(-1, None)], "doc_id long, text string"))
    labels = spark.createDataFrame([(k, y) for k, _, y in texts if k < 200], "doc_id long, quality int")
    scores = quality_classifier.score_quality(statistics, quality_classifier.fit_quality(statistics.join(labels, "doc_id")))
    assert scores.count() == 301
    assert _accuracy(scores.where("doc_id >= 200"), {k: bool(y) for k, _, y in texts}) > 0.95


def test_token_files(spark, tmp_path):
    rng, want, files = np.random.default_rng(5), set(), []
    for name, end in (("a", True), ("b", False), ("c", True)):
        ids = rng.integers(1, 9 if name != "c" else 2, 1000).astype("<u2")
        ids[ids == 5] = 0
        ids[-1] = 0 if end else 1
        ids.tofile(tmp_path / name)
        files.append((f"file://{tmp_path}/{name}", 1000))
        start = 0
        for k, stop in enumerate([*np.flatnonzero(ids == 0).tolist(), *([] if end else [1000])]):
            want.add((files[-1][0], k, start, stop - start, end or stop < 1000))
            start = stop + 1
    got = token_files.count_document_tokens(spark.createDataFrame([*files, files[0], (None, 3), ("file:///none", 0)], "path string, n_ids long"), end_id=0, block=64)
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(want)


def test_tool_calls(spark):
    # Made-up calls of two tools.
    calls = [(1, "a", 1, "add", '{"y": 2, "x": 1}'), (1, "b", 3, "add", '{"x": "1", "y": 2}'), (1, "c", 5, "add", '{"x": 1}'), (1, "d", 7, "now", "{}"), (1, "e", 9, "fly", "{}"), (1, "f", 11, "now", "[1"), (2, "a", 1, "now", "{}"), (2, "b", 1, "now", "{}"), (2, None, 2, "now", "{}")]
    results = [(1, "a", 2, "3"), (1, "z", 4, "?"), (2, "a", 2, "t"), (2, "a", 3, "late"), (2, "b", 3, None)]
    tools = [("add", "x", "integer", True), ("add", "y", "integer", True), ("now", None, None, None)]
    needs = [(1, "b", "a"), (1, "d", "b"), (1, "d", "a"), (2, "a", "b"), (2, "b", "a"), (1, "a", "gone")]
    got = tool_calls.link_tool_calls(
        spark.createDataFrame(calls + calls[:1], "conv_id long, call_id string, turn long, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, call_id string, turn long, content string"),
        spark.createDataFrame(tools, "name string, parameter string, type string, required boolean"),
        spark.createDataFrame(needs, "conv_id long, call_id string, needs_id string")).collect()
    assert {(r.conv_id, r.call_id): (r.layer, r.status) for r in got} == {
        (1, "a"): (0, "ok"), (1, "b"): (1, "argument of the wrong type"), (1, "c"): (0, "required argument missing"), (1, "d"): (2, "no result"), (1, "e"): (0, "unknown tool"),
        (1, "f"): (0, "arguments are no JSON object"), (1, "z"): (0, "no call"), (2, "a"): (None, "ok"), (2, "b"): (None, "ok"), (2, None): (0, "no result")}
    first = next(r for r in got if (r.conv_id, r.call_id) == (1, "a"))
    assert first.record == json.dumps({"arguments": {"x": 1, "y": 2}, "call_id": "a", "name": "add", "result": "3"}, separators=(",", ":"))


def test_licenses(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/c.py", "x = 1"), ("a/b/d.py", "# Licensed under the Apache License, Version 2.0\ny"), ("a/n/COPYING", "All rights reserved."), ("a/n/m/e.py", None), ("z/f.py", ""), ("g.py", "no licence here, only talk"), (None, "MIT License")]
    got = licenses.scan_licenses(spark.createDataFrame(files, "path string, text string"), licenses.license_templates(spark))
    assert {r.path: (r.license, r.license_from) for r in got.collect()} == {
        "a/LICENSE": ("MIT", "notice"), "a/b/c.py": ("MIT", "folder"), "a/b/d.py": ("Apache-2.0", "notice"), "a/n/COPYING": ("proprietary", "notice"),
        "a/n/m/e.py": ("proprietary", "folder"), "z/f.py": (None, None), "g.py": (None, None), None: (None, None)}


def test_licenses_named_within_other_text(spark):
    notices = {
        "The parser is small. Released under the MIT License. It needs no setup.": "MIT",
        "# SPDX-License-Identifier: Apache-2.0\nimport os": "Apache-2.0",
        "/* SPDX-License-Identifier: MIT */": "MIT",
        "// SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0",
        "SPDX-License-Identifier: BSD-2-Clause": "BSD-2-Clause",
        "# This source code is licensed under the MIT license found in the\n# LICENSE file in the root directory of this source tree.": "MIT",
        " * Licensed under the Apache\n * License, Version 2.0 (the \"License\");": "Apache-2.0",
        "Copyright 2020 The Authors. All rights reserved.\nThis file is released under the MIT licence.": "MIT",
        "Drivers need a license, and the city council gave permission for the new road.": None,
        "The license of the bar was renewed under the old rules.": None,
    }
    files = [(f"{k}/LICENSE", text) for k, text in enumerate(notices)] + [(f"{k}/src/a.py", "x = 1") for k in range(len(notices))]
    got = {r.path: r.license for r in licenses.scan_licenses(spark.createDataFrame(files, "path string, text string"), licenses.license_templates(spark)).collect()}
    assert got == {f"{k}/{name}": license for k, license in enumerate(notices.values()) for name in ("LICENSE", "src/a.py")}


def test_repeated_documents_stay_once(spark, docs):
    again = docs.unionByName(docs.where("doc_id in (0, 12, 48)")).unionByName(docs.where("doc_id = 48").withColumn("text", F.lit("zz another text under the same number")))
    once, twice = (corpus_pipeline.drop_near_duplicates(spark, d, "") for d in (docs, again))
    assert sorted(map(str, twice.collect())) == sorted(map(str, once.collect()))


def test_pipeline_stages(spark, docs, tmp_path):
    spark.createDataFrame([(1, prose(5, 3000)[200:420])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    now = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.written(stage(spark, now, str(tmp_path)), "test-stage")
        assert after.columns == docs.columns and after.count() <= now.count(), name
        now = after
    left = {r.doc_id for r in now.collect()}
    assert 0 in left and 3 not in left and 48 not in left
    assert corpus_pipeline.pack(spark, now, str(tmp_path)).select(F.count_distinct("doc_id")).first()[0] == len(left)


def test_licences_are_told_from_their_neighbours(spark):
    # Standard notices of the licences.
    gnu = "This library is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    notices = {
        gnu.format("Lesser General Public License", "2.1"): "LGPL-2.1", gnu.format("Lesser General Public License", "3"): "LGPL-3.0",
        gnu.format("General Public License", "2"): "GPL-2.0", gnu.format("General Public License", "3"): "GPL-3.0", gnu.format("Affero General Public License", "3"): "AGPL-3.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that": "ISC",
        "Released under the BSD 2-Clause License": "BSD-2-Clause",
    }
    files = spark.createDataFrame([(f"{k}.py", t, "old") for k, t in enumerate(notices)], "path string, text string, license string")
    got = {r.path: r.license for r in licenses.scan_licenses(files, licenses.license_templates(spark)).collect()}
    assert got == {f"{k}.py": name for k, name in enumerate(notices.values())}


def test_whole_numbers_are_integers(spark):
    given = {"5": None, "5.0": None, "12345678901234567890": None, "-0": None, "5.5": "argument of the wrong type", '"5"': "argument of the wrong type", "true": "argument of the wrong type"}
    calls = spark.createDataFrame([("add", f'{{"x": {x}}}') for x in given], "name string, arguments string")
    faults = tool_calls.argument_faults(calls, spark.createDataFrame([("add", "x", "integer", True)], "name string, parameter string, type string, required boolean"))
    assert {r.arguments[6:-1]: r.fault for r in faults.collect()} == given


def test_columns_of_the_same_names(spark, docs):
    named = docs.selectExpr("doc_id", "text", "1 kept", "2 n_removed")
    assert repeated_passages.remove_repeated_passages(named).columns == ["doc_id", "text", "kept", "n_removed", "n_spans"]


def test_quality_without_labels(spark, docs, no_docs):
    model = quality_classifier.fit_quality(quality_classifier.document_statistics(no_docs).selectExpr("*", "1 quality"))
    assert {r.score for r in quality_classifier.score_quality(quality_classifier.document_statistics(docs), model).collect()} == {0.5}
