"""Licence scanning against regular expressions and known places, on texts built here."""

import re

import pytest

from avialytics.llm import queries
from avialytics.llm.licence_texts import LICENCE_TEXTS
from avialytics.llm.licences import LicenceAutomaton, find_licences

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
MIT = next(text for label, text in LICENCE_TEXTS if label == "mit")


def test_registered_query(spark, tmp_path):
    texts = {1: None, 2: "", 3: "All rights reserved. ALL-RIGHTS\nreserved", 4: "all rights all rights reserved CC BY cc",
             5: "GNU General Public License", 6: "x " * 700_000 + "General Public License", 7: "\x85 ünï cc_by",
             8: "Released under the MIT License.", 9: MIT + " The software is provided as is."}
    rows = [(i, text, 7, "x") for i, text in texts.items()] + [(3, texts[3], 7, "x")]
    spark.createDataFrame(rows, "doc_id long, text string, n_words int, labels string").write.parquet(
        str(tmp_path / "documents.parquet"))
    got = sorted(queries.licensed_documents(spark, str(tmp_path)).collect())
    assert [row.doc_id for row in got] == [1, 2, 3, 3, 4, 5, 6, 7, 8, 9]
    for row in got:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in texts[row.doc_id] or "")
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(at, label) for phrase, label in PHRASES.items() for at in range(len(own))
                  if own[at:at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in places]
        assert tuple(row)[1:6] == (len(own), len(places), min(starts, default=None), max(starts, default=None),
                                   ",".join(sorted({label for _, label in places})))
        assert 0 <= row.score <= 1 and set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
    assert {row.labels for row in got if row.doc_id in (8, 9)} == {"mit"}


def test_empty_table(spark):
    assert find_licences(spark.createDataFrame([], "doc_id long, text string"), PHRASES).count() == 0


def test_a_changed_licence_is_found_where_it_stands(spark):
    changed = MIT.replace("free of charge", "without any charge").replace("the following conditions", "these conditions")
    text = "Some words before it. " + changed + " And some after. " + MIT
    found = find_licences(spark.createDataFrame([(1, text)], "doc_id long, text string"), {}).first()
    first, second = sorted(found.licences, key=lambda place: place.start)
    assert first.label == second.label == "mit" and first.start == 4 and first.stop <= second.start
    assert 0.8 <= first.coverage < 1 == second.coverage == found.coverage and second.stop == found.n_words


@pytest.mark.parametrize("label, text", [pair for pair in LICENCE_TEXTS if len(pair[1]) > 200])
def test_every_licence_is_told_from_the_others(label, text):
    automaton = LicenceAutomaton(LICENCE_TEXTS, PHRASES)
    _, _, runs = automaton.matches(f"Copyright. {text} End.".encode(), 4)
    assert [own for own, *_ in automaton.licences(automaton.spans(runs, 12), 0.8)] == [label]


def test_automaton_holds_exactly_the_runs_of_its_texts():
    texts = ["a b c b c d", "b c d a b", "c c c", "a b c b c d"]
    automaton = LicenceAutomaton([("x", text) for text in texts], {"c b": "p", "d": "q"})
    runs = {tuple(own[i:j]) for own in map(str.split, texts) for i in range(len(own)) for j in range(i + 1, len(own) + 1)}
    for sample in ("a b c d a b c b", "c c c c b e d d a", "b c b c d"):
        own = sample.split()
        expected = [(i, j) for i in range(len(own)) for j in range(i + 1, len(own) + 1) if tuple(own[i:j]) in runs]
        longest = {(i, j) for i, j in expected if not any(a <= i and b >= j and (a, b) != (i, j) for a, b in expected)}
        _, phrases, found = automaton.matches(sample.encode(), 1)
        assert {(i, j) for i, j, _ in found} == longest
        assert sorted(phrases) == sorted((i, i + len(p.split()), l) for p, l in (("c b", "p"), ("d", "q"))
                                         for i in range(len(own)) if own[i:i + len(p.split())] == p.split())
        for start, stop, state in found:
            assert {texts[text].split()[end - (stop - start):end] == own[start:stop] for text, end in automaton._ends[state]} == {True}
