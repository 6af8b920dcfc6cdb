"""The document operators against plain Python over small tables."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from shoplens.llm import jaccard, language, language_model, line_dedup, mixing, packing, passages, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def pairs(corpus):
    return [(r.doc_id, r.text or "") for r in corpus.collect()]


def ordered(rows):
    return sorted(rows, key=repr)


@pytest.mark.parametrize("group_texts", [500, 6, 2])
def test_passages_go_where_a_smaller_id_holds_them(corpus, monkeypatch, group_texts):
    monkeypatch.setattr(passages, "GROUP_TEXTS", group_texts)
    described, cut = passages.cut_repeats(corpus)
    removed = {r.text_key: r for r in cut.collect()}
    got = []
    for r in described.collect():
        copy = r.doc_id > r.first_id and r.n_words >= 50
        hit = removed.get(r.text_key)
        digest = hashlib.sha256(b"" if copy else hit.kept.encode()).hexdigest() if copy or hit else r.sha256
        got.append((None if r.doc_id == passages._NO_ID else r.doc_id, r.n_words if copy else hit.n_removed if hit else 0, digest))
    texts = [(math.inf if i is None else i, WORD.findall(t)) for i, t in pairs(corpus)]
    least = {}
    for i, w in texts:
        for a in range(len(w) - 49):
            least[tuple(w[a : a + 50])] = min(i, least.get(tuple(w[a : a + 50]), math.inf))
    want = []
    for i, w in texts:
        gone = {a + k for a in range(len(w) - 49) if least[tuple(w[a : a + 50])] < i for k in range(50)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        want.append((None if i == math.inf else i, len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    assert ordered(got) == ordered(want) and any(x[1] for x in want)


def test_longest_repeats_match_every_pair_of_places():
    draw, doc, words = np.random.default_rng(4), np.repeat([3, 1, 2, 3], 300), []
    base = draw.integers(0, 3, 200)
    for i in range(4):
        words += [*base[20 * i :], *([7] * (99 + 20 * i)), 100 + i]  # shared, then one word over and over
    words = np.array(words)
    got = passages.longest_repeats(words, doc)

    def common(a, b):
        n = 0
        while max(a, b) + n < len(words) and words[a + n] == words[b + n]:
            n += 1
        return n

    for a in range(0, len(words), 7):
        want = max((common(a, b) for b in range(len(words)) if doc[b] < doc[a]), default=0)
        assert got[a] == (want if want >= 50 else 0)


def test_similar_documents_match_all_pairs(corpus):
    found = jaccard.similar_documents(corpus).select("doc_id", "n_shingles", "component_id").collect()
    sets = []
    for i, t in pairs(corpus):
        w = WORD.findall(t.translate(FOLD))
        sets.append((i, {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()))
    root = list(range(len(sets)))
    for _ in sets:
        for a, (_, x) in enumerate(sets):
            for b, (_, y) in enumerate(sets[:a]):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[a]] == root[a] for a in range(len(sets))):
            break
    ids = defaultdict(list)
    for a, (i, _) in enumerate(sets):
        ids[root[a]] += [i] if i is not None else []
    want = [(i, len(x), min(ids[root[a]], default=None)) for a, (i, x) in enumerate(sets)]
    assert ordered(map(tuple, found)) == ordered(want)
    kept = jaccard.drop_similar_documents(corpus)
    assert kept.columns == corpus.columns
    assert kept.where("doc_id between 200 and 399").count() == 1


def test_different_texts_stay_whatever_their_ids(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(30))
    stay = [(None, text("a")), (None, text("b")), (7, text("c")), (7, text("d")), (None, ""), (None, ""), (8, None), (8, " \n")]
    copies = [(None, text("a")), (9, text("c")), (None, text("d") + " more")]
    kept = jaccard.drop_similar_documents(spark.createDataFrame(stay + copies, "doc_id long, text string"))
    assert ordered(map(tuple, kept.collect())) == ordered(stay)


def test_crowds_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", 8)
    base = [f"b{i}" for i in range(100)]
    rows = [(i, " ".join(base[:i] + ["other"] + base[i + 1 :])) for i in range(40)]
    found = jaccard.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}


def test_mix_reaches_targets_and_repeats_documents_at_most_thrice(corpus):
    timed, end = mixing.plan_mix(corpus)
    rows = timed.withColumn("times", mixing.taken_copies(end)).collect()
    total = sum(r.size * r.copies for r in rows)
    assert total == sum(len(WORD.findall(t)) for _, t in pairs(corpus))
    assert sum(r.size * r.copies * r.times for r in rows) <= total
    assert max(r.times for r in rows) <= mixing.MAX_REPEATS
    targets = {(r.source, r.source_size, r.target) for r in rows}
    assert sum(t for _, _, t in targets) == pytest.approx(total)
    assert all(t <= 3 * n + 1e-6 for _, n, t in targets)
    assert mixing.mix_documents(corpus).columns == corpus.columns


def test_line_windows_keep_the_first(corpus):
    rows = line_dedup.remove_repeated_lines(corpus).selectExpr("row.doc_id", "result.*").where("doc_id between 400 and 403")
    assert [r.n_removed for r in rows.orderBy("doc_id").collect()] == [0, 3, 3, 3]
    kept = line_dedup.drop_repeated_lines(corpus)
    assert kept.columns == corpus.columns and kept.count() == corpus.count()


def test_repeated_lines_match_every_window(spark):
    draw = random.Random(4)
    texts = {i: "\n".join(draw.choice(["a b", "c", "d e", "f", "", " g"]) for _ in range(draw.randrange(12))) for i in range(60)}
    windows = defaultdict(list)  # three lines with a word, whatever lies between them
    for i, text in texts.items():
        lines = [(n, tuple(WORD.findall(x))) for n, x in enumerate(text.split("\n")) if WORD.findall(x)]
        for k in range(len(lines) - 2):
            windows[tuple(w for _, w in lines[k : k + 3])].append((i, lines[k][0], lines[k + 2][0]))
    gone = {(i, n) for places in windows.values() for i, start, stop in sorted(places)[1:] for n in range(start, stop + 1)}
    want = {i: "\n".join(x for n, x in enumerate(text.split("\n")) if (i, n) not in gone) for i, text in texts.items()}
    rows = line_dedup.remove_repeated_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5))
    assert {r.doc_id: r.text for r in rows.select("row.doc_id", "result.text").collect()} == want and gone


def test_quality_counts(corpus):
    labels = corpus.selectExpr("doc_id", "int(doc_id < 600) as quality")
    model = quality.fit_quality_model(corpus, labels)
    got = quality.judge_documents(corpus, model).select("doc_id", "n_words", "word_chars", "n_repeat_words", "base_failed").collect()
    want = []
    for i, t in pairs(corpus):
        w = WORD.findall(t)
        at = defaultdict(list)
        for k in range(len(w) - 7):
            at[tuple(w[k : k + 8])].append(k)
        again = {k + j for v in at.values() if len(v) > 1 for k in v for j in range(8)}
        want.append((i, len(w), sum(map(len, w)), len(again), len(w) < 20 or 100 * len(again) > 30 * len(w)))
    assert ordered(map(tuple, got)) == ordered(want)
    assert quality.keep_good_documents(corpus, model).columns == corpus.columns


def test_filter_looks_repeated_bigrams_up_once(monkeypatch):
    """Against plain probing, with a slice that is elsewhere and an empty one."""
    draw = np.random.Generator(np.random.PCG64(8))
    start, bits = np.array([0, -1, 40, 40, 100]), np.array([320, 0, 0, 480, 800])
    data = np.packbits(draw.random(1600) < 0.85)
    grams = draw.integers(0, 2**64, 300, np.uint64).repeat(4)
    draw.shuffle(grams)

    def level(gram: int) -> int:
        place, found = (gram >> 32) * 5 >> 32, 0
        while start[place] >= 0 and bits[place]:
            first, step = (int(x[0]) for x in walk(np.array([gram % 2**40], np.uint64), found + 1))
            at = [(first + i * step) % int(bits[place]) for i in range(language_model.PROBES)]
            if not all(data[start[place] + a // 8] >> a % 8 & 1 for a in at):
                break
            found += 1
        return found

    walk, walked = language_model._walk, []
    monkeypatch.setattr(language_model, "_walk", lambda low, at: walked.append(len(low)) or walk(low, at))
    got = language_model.CountFilter(data, start, bits).levels(grams)
    assert got.tolist() == [level(g) for g in grams.tolist()] and got.max() > 1
    assert walked[0] <= 300
    assert len(language_model.CountFilter(data, start, bits).levels(grams[:0])) == 0


def test_language_model_base_scores_are_exact(corpus):
    got = language_model.score_texts(corpus, corpus.where("doc_id < 300")).select("doc_id", "n_tokens", "n_known", "base_score").collect()
    count = Counter(w for i, t in pairs(corpus) if i is not None and i < 300 for w in [*WORD.findall(t.translate(FOLD)), None])
    n, v = sum(count.values()), len(count)
    want = []
    for i, t in pairs(corpus):
        w = [*WORD.findall(t.translate(FOLD)), None]
        want.append((i, len(w), sum(count[x] > 0 for x in w), round(sum(math.log10((count[x] + 1) / (n + v + 1)) for x in w), 6)))
    assert ordered((*r[:3], round(r[3], 6)) for r in got) == ordered(want)


def test_memory_bounds_do_not_change_scores(corpus, monkeypatch):
    def scores():
        rows = language_model.score_texts(corpus, corpus.where("doc_id < 300")).collect()
        return ordered((r.doc_id, r.text_key, r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in rows)

    want = scores()
    monkeypatch.setattr(language_model, "COMMON_WORDS", 20)
    assert scores() == want
    monkeypatch.setattr(language_model, "FILTER_BYTES", 12_000)
    assert scores() == want


def test_a_filter_in_parts_stores_no_texts(corpus, monkeypatch):
    stored, saved = [], language_model.saved

    def save(rows, name):
        stored.append(saved(rows, name))
        return stored[-1]

    monkeypatch.setattr(language_model, "saved", save)
    monkeypatch.setattr(language_model, "FILTER_BYTES", 12_000)
    assert language_model.score_texts(corpus, corpus).count() == corpus.count()
    levels = [t for t in stored if "levels" in t.columns]
    assert len(levels) > 4 and not any("text" in t.columns for t in stored)


def test_copies_of_one_text_do_not_set_the_weights_of_others(spark):
    texts = ["red green blue"] * 3000 + ["one two three"] * 30
    train = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    score = language_model.score_texts(train.where("doc_id = 3000"), train).first().score
    assert score == pytest.approx(math.log10(30 / 3030), abs=0.3)  # only the first word is in doubt


def test_pieces_hold_the_tokenizer_ids_and_fill_sequences(corpus):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack_documents(corpus, path).collect()
    plain, want = Tokenizer.from_file(path), []
    for i, t in pairs(corpus):
        ids = np.array([*plain.encode(t, add_special_tokens=False).ids, 1], "<u4")
        want += [(i, k // 4096, len(ids[k : k + 4096]), zlib.crc32(ids[k : k + 4096].tobytes())) for k in range(0, len(ids), 4096)]
    assert ordered((r.doc_id, r.piece, r.length, r.ids_crc32) for r in rows) == ordered(want)
    filled = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 4096 and len(filled) <= sum(filled.values()) // 4096 + 2


def test_language_of_held_out_texts(spark):
    german = ["der hund und die katze schlafen heute nicht im garten", "ich habe das buch gestern nicht gelesen und gehe heim"]
    english = ["the dog and the cat do not sleep in the garden today", "i have not read the book yesterday and walk home"]
    train = spark.createDataFrame([(t, "de") for t in german] + [(t, "en") for t in english], "text string, lang string")
    test = spark.createDataFrame([(1, "die katze und der hund"), (2, "the cat and the dog"), (3, "12 !"), (4, None)], "doc_id long, text string")
    got = language.predict_languages(test, language.fit_languages(train)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["de", "en", "und", "und"]
    assert language.predict_languages(test, language.fit_languages(train.limit(0))).count() == 4
    # Texts shorter than an n-gram still count, and the usual language decides where nothing is known.
    more = train.union(spark.createDataFrame([("wir gehen nach haus und lesen dann noch ein buch",  "de")], train.schema))
    short = spark.createDataFrame([(1, "the"), (2, "der"), (3, "a b c"), (4, "日"), (5, "")], "doc_id long, text string")
    got = language.predict_languages(short, language.fit_languages(more)).orderBy("doc_id").collect()
    assert [(r.lang_pred, r.score > 0) for r in got] == [("en", True), ("de", True), ("de", False), ("de", False), ("und", False)]


def test_empty_tables(corpus):
    none = corpus.limit(0)
    assert jaccard.similar_documents(none).count() == 0
    assert line_dedup.remove_repeated_lines(none).count() == 0
    assert passages.cut_repeats(none)[0].count() == 0
    assert mixing.mix_documents(none).count() == 0
    assert language_model.score_texts(none, none).count() == 0
    assert packing.pack_documents(none, packing.default_tokenizer()).count() == 0
