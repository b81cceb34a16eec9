"""Packing, mixing, fingerprints, languages, scores, rules and archives on small made-up tables."""

import itertools
import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from aeroframe.llm import suffix_tree
from aeroframe.llm.decision_lists import judge_quality, text_statistics
from aeroframe.llm.language_spans import best_path, language_spans, train_languages
from aeroframe.llm.merkle import build_tree, first_difference, likeness, merkle_tree
from aeroframe.llm.packing import fill_plan, fullest, pack_documents
from aeroframe.llm.source_schedule import mix_sources
from aeroframe.llm.suffix_tree import score_texts
from aeroframe.llm.warc_zip import read_records, write_packages
from aeroframe.session import run_dir
from aeroframe.sources import storage

TEXTS = ["Hello, world. " * n for n in (1, 3, 40, 700)] + ["a" + " " * 300_000 + "b", "x" * 50_000] + [None, "", "naïve café 東京 <|endoftext|>", "  \n\n x"]


def test_fullest_combination_matches_brute_force():
    rng = random.Random(3)
    for _ in range(50):
        pieces = [rng.randint(1, 20) for _ in range(8)]
        counts = {x: pieces.count(x) for x in pieces}
        best = max(s for n in range(9) for c in itertools.combinations(pieces, n) if (s := sum(c)) <= 31)
        used = fullest(counts, 31)
        assert sum(x * n for x, n in used.items()) == best
        assert all(n <= counts[x] for x, n in used.items())
    plan = fill_plan({7: 3, 5: 4, 3: 9}, 10)
    assert {x: sum(t * u.get(x, 0) for t, u in plan) for x in (7, 5, 3)} == {7: 3, 5: 4, 3: 9}


def test_packed_pieces_are_the_documents(documents):
    from tokenizers import Tokenizer

    reader = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    reader.encode_special_tokens = True
    rows = pack_documents(documents(TEXTS), capacity=64).toPandas()
    for doc_id, pieces in rows.groupby("doc_id"):
        ids = np.array(reader.encode(TEXTS[doc_id] or "", add_special_tokens=False).ids + [0], dtype="<u4")
        assert pieces["length"].sum() == len(ids)
        for p in pieces.itertuples():
            assert zlib.crc32(ids[p.start : p.start + p.length]) == p.ids_crc32
    rows = rows.sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id")["length"].cumsum() - rows["length"] == rows["offset"]).all()
    assert rows.groupby("sequence_id")["length"].sum().max() <= 64
    assert pack_documents(documents([])).count() == 0


def test_mix_meets_its_targets(documents):
    texts = [None if i % 17 == 0 else "w " * (i % 50) for i in range(300)]
    sources = [None if i % 11 == 0 else "abc"[min(i % 6, 2)] for i in range(300)]
    sizes, mix = mix_sources(documents(texts, sources), block_words=16)
    taken = mix.groupBy("doc_id").agg(F.sum("length").alias("taken"))
    rows = sizes.join(taken, "doc_id", "left").fillna(0, ["taken"]).toPandas()
    assert len(rows) == 300 and (rows["taken"] <= 2 * rows["size"]).all()
    for _, own in rows.groupby("source", dropna=False):
        assert abs(own["taken"].sum() - own["target"].iloc[0]) <= 1
    assert abs(rows.drop_duplicates("source")["target"].sum() - 1.5 * rows["size"].sum()) < 1e-6
    assert mix_sources(documents([]))[1].count() == 0


def test_fingerprints_tell_texts_apart(spark):
    assert build_tree("a b")["root"] != build_tree("a  b")["root"] != build_tree("a b\n")["root"]
    lines = [f"line {i} has words of its own number {i}." for i in range(40)]
    edited = [*lines[:30], "changed", *lines[31:]]
    rows = [("\n".join(lines), "\n".join(edited)), ("same", "same"), (None, ""), ("x", None)]
    a, b = merkle_tree("a"), merkle_tree("b")
    found = spark.createDataFrame(rows, "a string, b string").select(a.alias("a"), b.alias("b"))
    found = found.select(likeness(F.col("a"), F.col("b")).alias("n"), first_difference(F.col("a"), F.col("b")).alias("at"))
    near, same, empty, other = found.collect()
    assert 0.9 < near["n"] < 1 and near["at"] == 30
    assert (same["n"], same["at"], empty["n"], other["n"]) == (1, None, 1, 0)


def test_an_edit_changes_few_phrases():
    """One more word at the start, in long lines with and without blanks (made-up text)."""
    rng = random.Random(3)
    spaced = " ".join(f"word{rng.randrange(10**4)}" for _ in range(400))
    unspaced = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(900))
    for line in (spaced, unspaced):
        a, b = (build_tree(t)["phrases"] for t in (line, "new " + line))
        assert len(a) > 40 and len(set(a) - set(b)) <= 2
        both = build_tree(f"other\n{line}\nlast")["paragraphs"]
        assert build_tree(line)["paragraphs"] == both[1:2]
    assert len(set(build_tree("x" * 10**6)["phrases"])) <= 2
    texts = ["a", "a\n", "\na", "a\n\n", " a", "a ", "\n", "", "A"]
    assert len({build_tree(t)["root"] for t in texts}) == len(texts)


def test_best_path_matches_brute_force():
    scores = np.random.default_rng(1).normal(size=(11, 3))
    bounds = np.array([0, 6, 6, 11])
    labels = best_path(scores, bounds, 1.5)
    for a, b in zip(bounds, bounds[1:]):
        worth = lambda p: sum(scores[a + i, x] for i, x in enumerate(p)) - 1.5 * sum(x != y for x, y in zip(p, p[1:]))
        assert worth(tuple(labels[a:b])) == pytest.approx(max(map(worth, itertools.product(range(3), repeat=b - a))))


def test_spans_of_a_mixed_text(spark, documents):
    english, russian = "the cat and the dog went to the house ", "кошка и собака пошли в старый дом "
    rows = [(english * 3, "en"), (russian * 3, "ru"), ("le chat et le chien sont dans la maison " * 3, "fr"), (None, "en")]
    model = train_languages(spark.createDataFrame(rows, "text string, lang string"))
    letters = language_spans(documents(["々", "ℂ", "1 ª"]), model).collect()
    assert all(r["lang"] in ("en", "ru", "fr") and r["score"] == 1 for r in letters)
    found = language_spans(documents([english * 2 + russian, None, "12 !?", ""]), model).orderBy("doc_id").collect()
    assert [s["lang"] for s in found[0]["spans"]] == ["en", "ru"] and found[0]["lang"] == "en"
    assert [(r["lang"], r["score"]) for r in found[1:]] == [("und", 0.0)] * 3


def test_scores_of_repeated_text(documents):
    passage = " ".join(f"word{i}" for i in range(30))
    rows = {r["doc_id"]: r for r in score_texts(documents([passage, passage, passage, None, "new"]), F.col("doc_id") < 2).collect()}
    assert rows[2]["n_known"] == rows[2]["n_tokens"] == 31 and rows[2]["train_tokens"] == 62
    assert rows[2]["score"] > rows[2]["base_score"] / 2
    assert rows[2]["base_score"] == pytest.approx(31 * np.log10(3 / (62 + 31 + 1)))
    assert (rows[3]["n_tokens"], rows[4]["n_known"]) == (1, 1)


def test_longest_kept_context_scores_each_word(documents):
    """Scores match a plain count over contexts of every length, on made-up chains of words."""
    rng = random.Random(5)
    chains = [[f"c{i}w{j}" for j in range(6)] for i in range(40)]
    texts = [" ".join(w for _ in range(12) for w in ["the", *rng.choice(chains)[rng.randrange(4) :]]) for _ in range(30)]
    lines = [["<"] * 3 + t.split() + [">"] for t in texts]
    counts, after = Counter(), defaultdict(Counter)
    for line in lines[:20]:
        for i in range(3, len(line)):
            counts[line[i]] += 1
            for k in (1, 2, 3):
                after[tuple(line[i - k : i])][line[i]] += 1
    total = sum(counts.values())
    equal = sum(n * n for w, n in counts.items() if w != ">") / total**2
    kept, lengths = {}, Counter()
    for context, nexts in after.items():
        size = sum(nexts.values())
        if sum(n * (n - 1) for n in nexts.values()) > 20 * equal * size * (size - 1):
            kept[context] = nexts, size
    rows = {r["doc_id"]: r["score"] for r in score_texts(documents(texts), F.col("doc_id") < 20).collect()}
    for number, line in enumerate(lines):
        score = 0.0
        for i in range(3, len(line)):
            chance = (counts[line[i]] + 1) / (total + len(counts) + 1)
            own = [k for k in (1, 2, 3) if tuple(line[i - k : i]) in kept]
            lengths[max(own, default=0)] += 1
            for k in own:
                nexts, size = kept[tuple(line[i - k : i])]
                chance = (nexts[line[i]] + 10 * chance) / (size + 10)
            score += np.log10(chance)
        assert rows[number] == pytest.approx(score)
    assert all(lengths[k] for k in range(4))


def test_next_words_unseen_in_a_context_share_no_count(documents):
    """Of thousands of unseen next words, none takes the count of a seen one."""
    filler = " ".join(f"f{i}" for i in range(200))
    texts = [filler + " start seen", "start seen", "start seen", *(f"start new{i}" for i in range(6000))]
    rows = score_texts(documents(texts), F.col("doc_id") < 3).where("doc_id > 2").collect()
    assert len({round(r["score"], 9) for r in rows}) == 1


def test_scores_do_not_depend_on_partitions(spark):
    """A word that most partitions hardly have counts in full."""
    filler = F.repeat(F.lit(" ".join(f"f{i}" for i in range(10_000)) + " "), 41)
    often = F.when(F.col("doc_id") == 0, F.repeat(F.lit("rare next "), 30)).otherwise("rare next")
    text = F.when(F.col("doc_id") < 8, F.concat(filler, often)).otherwise("other rare next")
    scores = []
    for parts in (1, 9):
        docs = spark.range(0, 9, 1, parts).toDF("doc_id").withColumn("text", text)
        scores.append(score_texts(docs, F.col("doc_id") < 8).where("doc_id = 8").first()["score"])
    assert scores[0] == pytest.approx(scores[1])


def test_scores_do_not_depend_on_which_words_are_frequent(documents, monkeypatch):
    """Runs that begin with a frequent word are counted in several places (made-up text)."""
    rng = random.Random(8)
    texts = [" ".join(f"w{int(rng.paretovariate(0.7)) % 500} then" for _ in range(200)) for _ in range(40)]
    scores = []
    for share in (1.0, 0.01, 1e-6):
        monkeypatch.setattr(suffix_tree, "FREQUENT", share)
        scores.append([r["score"] for r in score_texts(documents(texts), F.col("doc_id") < 30).orderBy("doc_id").collect()])
    assert scores[0] == pytest.approx(scores[1]) and scores[0] == pytest.approx(scores[2])


def test_scoring_stores_less_than_the_texts(spark, documents, monkeypatch):
    """Counts of all runs of words take less room than the words (made-up text)."""
    rng = random.Random(9)
    texts = [" ".join(f"word{int(rng.paretovariate(0.7)) % 5000}" for _ in range(1000)) for _ in range(100)]
    folders = []
    monkeypatch.setattr(storage, "run_dir", lambda *a, **k: folders.append(run_dir(*a, **k)) or folders[-1])
    assert score_texts(documents(texts), F.col("doc_id") < 80).count() == 100
    files = [f for folder in folders for f in Path(folder.removeprefix("file:")).rglob("*.parquet")]
    assert files and sum(f.stat().st_size for f in files) < sum(map(len, texts))


def test_rules_learn_what_labels_say(spark, documents):
    rng = random.Random(5)
    good = [" ".join(f"w{rng.randrange(10**6)}x" for _ in range(40)) for _ in range(120)]
    texts = good[:60] + [t.replace(" ", " ### ") for t in good[60:]] + ["", None, "a b c d e " * 9]
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)], "doc_id bigint, quality int")
    kept = {r["doc_id"]: r["kept"] for r in judge_quality(documents(texts), labels, min_covered=3).collect()}
    assert kept == {i: i < 60 for i in range(123)}
    stats = text_statistics(documents(["a b c d e f\n\na b c d e g\na b c d e g"])).first()
    assert (stats["n_words"], stats["n_dup_lines"], stats["n_repeat_words"]) == (18, 1, 17)


def test_archives_round_trip(spark):
    pages = [(5, "http://a/ b", "<p>é"), (3, None, "<p>é"), (9, "http://c", None), (1, "u", "x" * 9)]
    packages = write_packages(spark.createDataFrame(pages, "page_id bigint, url string, html string"))
    rows = {r["record_id"]: r for r in read_records(packages).collect()}
    assert {i[-1]: (r["record_type"], r["refers_to"], r["payload_bytes"]) for i, r in rows.items()} == {
        "5": ("revisit", "urn:record:3", 5), "3": ("response", None, 5), "9": ("response", None, 0), "1": ("response", None, 9)
    }
    assert bytes(rows["urn:record:3"]["payload"]).decode() == "<p>é"
