"""The counts equal a plain reading of the text."""

from __future__ import annotations

import re
from collections import Counter

from bondmart.llm.quality_rules import RULES, judge_quality
from tests.llm.conftest import SCHEMA

WORD = r"[^\x20\x09-\x0D]+"


def counted(text: str) -> tuple:
    words = re.findall(WORD, text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), len("".join(words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_counts(odd, spark):
    repeats = ["a b c a b c a", "x x x x", "a b\na b\n\n \na b", "p q r s p q r t q r s", "#*$ | <> &%", "a  b\r\na  b"]
    docs = odd.unionByName(spark.createDataFrame([(i, t, None, None, None, None) for i, t in enumerate(repeats)], SCHEMA))
    wanted = Counter((r.doc_id, *counted(r.text or "")) for r in docs.collect())
    assert Counter(tuple(r)[:6] for r in judge_quality(docs).collect()) == wanted


def test_rules_name_what_is_broken(spark):
    good = "the man of the house was in the garden with a friend and " * 1 + " ".join(f"word{i} the" for i in range(40))
    shouted = good.upper()
    docs = spark.createDataFrame([(1, good), (2, shouted), (3, "too short")], "doc_id long, text string")
    broken = {r.doc_id: r.broken for r in judge_quality(docs, RULES).collect()}
    assert broken[1] == []
    assert "upper_share" in broken[2]
    assert "n_words" in broken[3]


def test_stop_words_count_only_where_they_are_known(spark):
    """Texts made up of words that no list holds, in languages with and without a list."""
    russian, finnish = (" ".join(word + ending for word in words for ending in endings) for words, endings in (
        ("книга город вечер письмо дорога зима лето река сад дом".split(), "абвгде"),
        ("talo kaupunki ilta kirje tie talvi joki puutarha kirja metsä".split(), "ijklmn"),
    ))
    italian = "il libro della casa che non si trova in una via di una città e " + " ".join(f"parola{i} di" for i in range(30))
    rows = [(1, russian, None), (2, finnish, "fi"), (3, finnish, "en"), (4, italian, None), (5, russian, "en"), (6, finnish, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    broken = {r.doc_id for r in judge_quality(docs).collect() if "stop_word_share" in r.broken}
    assert broken == {3, 5, 6}
    assert {r.doc_id for r in judge_quality(docs.drop("lang")).collect() if "stop_word_share" in r.broken} == {2, 3, 6}


def test_no_documents(empty):
    assert judge_quality(empty).count() == 0
