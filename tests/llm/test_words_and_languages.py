"""Phrases, languages and spelling variants against plain computations, on small tables with odd rows."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pytest

from roadwatch.llm.language import fit_language, predict_language
from roadwatch.llm.phrases import collocations
from roadwatch.llm.spelling import letter_runs, spelling_variants
from roadwatch.llm.word_index import WordIndex

SCHEMA = "doc_id long, text string, lang string, word string, score string, n string, shard string"
#: Texts made up for these tests: nothing, white space, marks only, other scripts, and a very long one.
ODD = [None, "", " ", "\n\n.,", "...", "a", "日本語 の、テスト 😀", "x\0y z", "so it goes " * 20_000, "l" * 30_000]


def table(spark, texts, lang="en"):
    """Rows with extra columns whose names the operators use themselves."""
    rows = [(i, t, lang, "word", "score", "n", None) for i, t in enumerate(texts)] + [(None, "no id here", None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_extensions_count_every_phrase():
    sequence = np.insert(np.random.default_rng(1).integers(0, 5, 3000), 0, 0)
    index = WordIndex(sequence, 4)
    phrases = index.single_words()
    for size, to_left in ((2, True), (3, False), (4, True)):
        phrases = index.extended(phrases, to_left)
        runs = [tuple(sequence[i : i + size].tolist()) for i in range(len(sequence) - size + 1)]
        expected = collections.Counter(r for r in runs if 0 not in r)
        assert dict(zip(map(tuple, phrases.words.tolist()), phrases.count.tolist())) == expected


def plain_collocations(texts, least, reported):
    f, n = collections.Counter(), 0
    for text in texts:
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            n += len(words)
            f.update(tuple(words[i : i + k]) for k in (1, 2, 3, 4) for i in range(len(words) - k + 1))
    candidates = {g: a for g, a in f.items() if len(g) > 1 and a >= least}
    inner = {g[i:j] for g, a in candidates.items() for i in range(len(g)) for j in range(i + 2, len(g) + 1)
             if j - i < len(g) and 100 * a >= 80 * f[g[i:j]]}
    rows = []
    for g, a in candidates.items():
        if g not in inner:
            score, k = min((2_000_000 * a // (f[g[:k]] + f[g[k:]]), k) for k in range(1, len(g)))
            rows.append((-score, -a, " ".join(g).encode(), f[g[:k]], f[g[k:]]))
    return [(i, p.decode(), -a, x, y, n, -s) for i, (s, a, p, x, y) in enumerate(sorted(rows)[:reported], 1)]


@pytest.mark.parametrize("reported", [10_000, 7])
def test_collocations_equal_a_plain_count(spark, reported):
    r = random.Random(3)
    vocabulary = ["Alpha", "beta", "gamma", "delta", "é", "new york", "as well as", "in spite of the"] + [f"w{i}" for i in range(30)]
    texts = ODD + ["".join(r.choice(vocabulary) + r.choice([" ", " ", " ", "\t", ", ", ".\n"]) for _ in range(120)) for _ in range(40)]
    found = collocations(table(spark, texts), least_count=12, reported=reported).where("lang = 'en'")
    assert sorted(tuple(x)[1:] for x in found.collect()) == plain_collocations(texts, 12, reported)


def test_collocations_of_an_empty_table(spark):
    assert collocations(table(spark, []).limit(0)).count() == 0


#: Made-up languages: each has its own syllables.
SYLLABLES = {"aa": "ka to mi ra ne so".split(), "bb": "schu ber gen lich ung ei".split(), "cc": "на пре сто ва ли но".split()}


def sentence(lang, seed, words=40):
    r = random.Random(f"{lang}{seed}")
    return " ".join("".join(r.choices(SYLLABLES[lang], k=3)) for _ in range(words))


def test_languages_of_unseen_texts(spark):
    seen = [(i, sentence(lang, i), lang) for i, lang in enumerate(["aa"] * 60 + ["bb"] * 20 + ["cc"] * 20)]
    seen += [(1000 + i, t, "aa") for i, t in enumerate(ODD[:5])] + [(None, "ka", "aa"), (1, None, None)]
    model = fit_language(spark.createDataFrame(seen, "doc_id long, text string, lang string"))
    texts = [sentence(lang, 1000 + i, size) for lang in SYLLABLES for i, size in enumerate((5, 40, 5000))] + ODD
    found = {x.doc_id: x for x in predict_language(table(spark, texts), model).collect()}
    assert [found[i].lang_pred for i in range(9)] == [lang for lang in SYLLABLES for _ in range(3)]
    assert all(0 <= x.score <= 1 for x in found.values())
    without_letters = [i for i, t in enumerate(texts) if not re.search(r"[^\W\d_]", t or "")]
    assert [i for i in found if found[i].lang_pred == "und"] and sorted(i for i in found if found[i].lang_pred == "und") == without_letters
    assert predict_language(table(spark, texts).limit(0), model).count() == 0


def test_no_language_is_learned_from_nothing(spark):
    model = fit_language(table(spark, ODD, lang=None))
    assert {tuple(x)[1:] for x in predict_language(table(spark, ODD), model).collect()} == {("und", 0.0)}


def one_edit(x, y):
    if len(x) == len(y):
        return sum(a != b for a, b in zip(x, y)) == 1
    short, long = sorted((x, y), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_variants_equal_a_comparison_of_all_words(spark):
    r, counts = random.Random(5), collections.Counter({"l" * 30_000: 3, "anagram": 40, "nagaram": 3, "anagrm": 7, "anagrmé": 2})
    for _ in range(60):
        word = "".join(r.choices("abcdeéÀ", k=r.randrange(5, 9)))
        for n in (50, 10, 2, 2):
            counts[word] += n
            i = r.randrange(len(word))
            word = word[:i] + r.choice(["", "x", word[i] + "y"]) + word[i + 1 :]
    rows = [(w, None) for w, n in counts.items() for _ in range(n)] + [(None, None), ("кириллица", None), ("кириллица", None)]
    found = spelling_variants(spark.createDataFrame(rows, "word string, form string").repartition(3), least_letters=5, least_count=2)

    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 2}
    near = {w: [v for v in words if one_edit(v, w)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: b if b and words[b] >= 5 * words[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    expected = {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}
    assert {tuple(x) for x in found.collect()} == expected and any(form[f] for f in form.values() if f)


def test_letter_runs_of_odd_texts(spark):
    texts = ["Ab1cÉé-D", *ODD]
    found = collections.defaultdict(list)
    for x in letter_runs(table(spark, texts)).select("doc_id", "word").collect():
        found[x.doc_id].append(x.word)
    assert found[0] == ["ab", "cÉé", "d"] and len(found[9]) == 60_000 and found[10] == ["l" * 30_000] and not {1, 2, 3, 4} & set(found)
    assert spelling_variants(letter_runs(table(spark, []).limit(0))).count() == 0
