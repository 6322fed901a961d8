"""Spelling variants against comparing all words.  All words are made up."""

import random
from collections import Counter

import pytest

from shelfkit.llm import spelling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else a[same:] == b[same + 1:])


def expected_forms(counts, times=5):
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    form = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: f for w, f in form.items() if counts[f] >= times * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word
    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def forms(docs, **options):
    rows = spelling.spelling_forms(docs, **options).collect()
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}
    assert len(found) == len(rows)
    return found


def family(rng, word, edits):
    """A word with variants of it, some several edits away."""
    found = [word]
    for _ in range(edits):
        word, at = rng.choice(found), rng.randrange(6)
        found.append(word[:at] + rng.choice(["", "a", "é", "ab"]) + word[at + 1:])
    return found


@pytest.mark.parametrize("limits", [(50, 2000), (2, 3)])
def test_forms_match_comparing_all_words(spark, monkeypatch, limits):
    monkeypatch.setattr(spelling, "LIST_WORDS", limits[0])
    monkeypatch.setattr(spelling, "TILE_WORDS", limits[1])
    rng = random.Random(2)
    counts = Counter()
    for _ in range(60):
        base = "".join(rng.choice("abenorst") for _ in range(rng.randint(6, 9))) + rng.choice(["", "nation", "nananana"])
        for word in family(rng, base, 12):
            counts[word] += rng.choice([1, 5, 6, 30, 160, 900])
    texts = [" ".join([w.title()] * n) for w, n in counts.items()] + [None, "", "12 ×÷ 日本語", "x" * 300_000]
    docs = spark.createDataFrame([(t, 1, "key") for t in texts], "text string, n long, word string")
    words = Counter(w for t in texts[:-3] if t for w in t.translate(LOWER).split())
    assert forms(docs) == expected_forms({w: n for w, n in words.items() if len(w) >= 6 and n >= 5})


def test_ties_go_to_the_first_in_code_point_order(spark):
    text = "wordes " * 5 + "wordés wordas " * 50
    found = forms(spark.createDataFrame([(text,)], "text string"))
    assert found["wordes"] == ("wordas", "wordas", 5, 2, 50)
    assert found["wordas"] == (None, "wordas", 50, 2, None)


def test_forms_of_nothing(spark):
    docs = spark.createDataFrame([(None,), ("",)], "text string")
    assert forms(docs) == forms(docs.limit(0)) == {}
    with pytest.raises(ValueError, match="characters"):
        spelling.spelling_forms(docs, min_length=3)


def test_an_edit_changes_no_more_grams_than_the_bound():
    rng = random.Random(6)
    continued = {g: 9 for g in ("nat", "ati", "tio", "nati", "ion", "^na", "on$")}
    for _ in range(300):
        word = "".join(rng.choice(["na", "tion", "a", "t"]) for _ in range(5))[:9].ljust(6, "x")
        at = rng.randrange(len(word) + 1)
        other = word[:at] + rng.choice(["", "n", "i"]) + word[at + rng.randint(0, 1):]
        grams = []
        for text in (f"^{word}$", f"^{other}$"):
            places = spelling.gram_places(text, continued, 5)
            grams.append((Counter(text[a:b] for a, b in places), spelling.most_affected(places)))
        if len(other) >= 6 and one_edit_apart(word, other):
            shared = (grams[0][0] & grams[1][0]).total()
            assert all(shared >= max(1, held.total() - bound) for held, bound in grams)
