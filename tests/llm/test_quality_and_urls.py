"""What the quality and address models learn from: whole texts, and words of
any length. All texts and names are made up for the tests."""

import itertools
import math
import random

import numpy as np
import pytest

from tablewright.llm import quality, urls


def test_dictionary_learns_from_all_of_a_long_text():
    rng = random.Random(1)
    noise = lambda n: bytes(rng.randrange(256) for _ in range(n))
    phrase = b"a sentence that every example holds far from its start, between other things"
    # the shared phrase lies where every eighth of a text would be skipped after 1,024 bytes
    texts = [noise(3000) + phrase + noise(13_000) for _ in range(40)]
    assert phrase[10:60] in quality.build_dictionary(texts, 1 << 14)


def test_calibration_is_level_within_separated_classes():
    x = np.arange(10.0)
    knots, values = quality._monotone(x, np.where(x < 6, 0.0, 1.0), np.ones(10))
    assert np.interp(x, knots, values).tolist() == [0.0] * 6 + [1.0] * 4


def test_calibration_pools_what_falls():
    knots, values = quality._monotone(np.array([0.0, 1.0, 2.0, 3.0]), np.array([0.2, 0.8, 0.4, 0.9]),
                                      np.array([1.0, 1.0, 3.0, 1.0]))
    assert np.interp([0, 1, 2, 3], knots, values) == pytest.approx([0.2, 0.5, 0.5, 0.9])


def test_split_is_the_likeliest_of_all():
    rng = random.Random(2)
    total = 5000
    for _ in range(200):
        name = "".join(rng.choice("ab") for _ in range(rng.randint(1, 9)))
        counts = {"".join(rng.choice("ab") for _ in range(rng.randint(1, 5))): rng.randint(1, 900)
                  for _ in range(6)}

        def value(words):
            return sum(math.log((counts.get(w) or 10.0 / 10 ** len(w)) / total) for w in words)

        ways = []
        for cuts in itertools.product([0, 1], repeat=len(name) - 1):
            ends = [i + 1 for i, c in enumerate(cuts) if c] + [len(name)]
            ways.append([name[a:b] for a, b in zip([0] + ends, ends)])
        found = urls.split_words(name, counts, total)
        assert "".join(found) == name
        assert value(found) == pytest.approx(max(map(value, ways)))


def test_long_words_stay_whole(spark):
    word = "donaudampfschifffahrtsgesellschaft"
    names = spark.createDataFrame([("meine" + word,), (word,), ("zq",), ("",), (None,)], "name string")
    texts = spark.createDataFrame([(f"Meine {word} und meine",)] * 20 + [(None,), ("",)], "text string")
    assert {r.name: r.words for r in urls.segment_names(names, texts).collect()} == {
        "meine" + word: ["meine", word], word: [word], "zq": ["zq"]}


def test_names_without_any_known_word(spark):
    names = spark.createDataFrame([("abc",)], "name string")
    texts = spark.createDataFrame([], "text string")
    assert ["".join(r.words) for r in urls.segment_names(names, texts).collect()] == ["abc"]
