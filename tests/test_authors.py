"""Names apart by typing errors, and strings of several names.  Names are made up."""

import random
import re
import unicodedata

from pyspark.sql import functions as F

from shelfkit.operators.similar_names import LONG_NAME, near_names
from shelfkit.plans import authors
from shelfkit.sources.tables import Catalog
from tests.conftest import folder


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def fold(name):
    return " ".join(unicodedata.normalize("NFC", name).split()).lower()


def test_no_near_name_is_missed(spark):
    rng = random.Random(1)
    known = {"", "a", "bc", "nguyễn văn an"}
    for length in (4, 9, 20, LONG_NAME - 1, LONG_NAME, LONG_NAME + 1, 90):
        known |= {"".join(rng.choice("anh vuễ") for _ in range(length)) for _ in range(15)}
    names = {"ab", "xyz"}
    for name in known:
        for n in (1, 2, 3):
            for _ in range(n):
                at = rng.randrange(len(name) + 1)
                name = name[:at] + rng.choice(["", "n", "xx"[:1]]) + name[at + rng.randint(0, 1):]
            names.add(name)
    found = near_names(spark.createDataFrame([(n,) for n in names], "n string"),
                       spark.createDataFrame([(n,) for n in [*known, None]], "n string"))
    assert sorted(map(tuple, found.collect())) == sorted(
        (a, b, edits(a, b)) for a in names for b in known if edits(a, b) <= 2)


def test_misspelled_authors_match_comparing_all(spark, data_root):
    base = folder(data_root, "odd")
    cat = Catalog(spark, base)
    staged = [fold(r.author) for r in cat.staged().where("author IS NOT NULL").select("author").collect()]
    stored = [(r.author_id, r.author_name, fold(r.author_name)) for r in cat.stored("author").collect()
              if r.author_name is not None]
    known = {name for _, _, name in stored}
    new = {name for name in staged if name not in known}
    expected = {(a, i, name, edits(a, b), staged.count(a)) for a in new for i, name, b in stored
                if abs(len(a) - len(b)) <= 2 and edits(a, b) <= 2}
    found = authors.match_misspelled_authors(spark, base).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def names_in(author):
    parts = re.split(r",|(?<=\s)-(?=\s)", author or "")
    return [" ".join(p.split()) for p in parts if p.strip()] or [None]


def test_persons_match_a_plain_numbering(spark, data_root):
    base = folder(data_root, "odd")
    numbers, called, links = {}, {}, set()
    for r in Catalog(spark, base).staged().select("src_seq", "sku", "author").orderBy("src_seq").collect():
        for name in names_in(r.author):
            person = name and fold(name)
            number = numbers.setdefault(person, len(numbers) + 1)
            called.setdefault(person, name)
            if r.sku is not None:
                links.add((r.sku, number, called[person]))
    found = authors.split_authors(spark, base)
    assert dict(found.dtypes)["author_id"] == "int"
    assert sorted(map(tuple, found.collect()), key=str) == sorted(links, key=str)


def test_hyphens_within_names_stay(spark):
    staged = ["An-Na, Bo", "bo  - AN-NA", " , ", None, "Bo -Cu"]
    rows = spark.createDataFrame(list(enumerate(staged)), "i int, author string")
    split = rows.select(F.split("author", authors.BETWEEN_NAMES).alias("names")).collect()
    assert [r.names and len(r.names) for r in split] == [2, 2, 2, None, 1]
