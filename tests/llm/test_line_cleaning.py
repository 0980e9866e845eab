from collections import Counter

import pytest

from clickpulse.llm import line_cleaning
from tests.llm.helpers import DOCUMENTS, ODD_TEXTS, frame, made_up


def counts_by_hand(text):
    text = text or ""
    words = text.encode().split()
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if line.encode().split()]
    return (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated),
            len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_counts_match_the_definitions(spark):
    texts = made_up(80, vocabulary=3, longest=40) + made_up(40) + ODD_TEXTS + ["a b\nc\na b\n \n \nc | # *"]
    rows = line_cleaning.clean_lines(frame(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r)[1:7] == counts_by_hand(texts[r["doc_id"]])
        assert not (r["base_failed"] and r["kept"])


@pytest.mark.parametrize("line, rule", [
    ("A plain sentence, with a comma and an end.", None), ("", None),
    ("Of%%% athe*** erntwh.%%% thntatwh&&& ndreea$$$ an%%%", "punctuation"),
    ("Home | News | Sport | Weather | About us", "navigation"), ("home > news > sport", "navigation"),
    ("We use cookies on this site.", "boilerplate"), ("the the the the end", "boilerplate"),
    ("Diese Seite verwendet Cookies.", "boilerplate"), ("© 2020 – Tous droits réservés", "boilerplate"),
    ("Leer más", "boilerplate"), ("Long lines may well say click here, as long as they have a lot more to tell than that one phrase.", None)])
def test_line_rules(line, rule):
    assert line_cleaning.failed_rule(line) == rule


def test_documents_losing_too_much_are_rejected(spark):
    good = "This sentence is perfectly fine and has quite a few words in it."
    other = "Another line tells something else, and nothing of it was said before."
    menu = "Home | News | Sport | Weather | About us"
    rows = line_cleaning.clean_lines(frame(spark, [good, f"{good}\n{menu}\n{other}", f"{menu}\n{good}\n{menu} | More"]))
    found = {r["doc_id"]: r for r in rows.collect()}
    assert [found[i]["kept"] for i in range(3)] == [True, True, False]
    assert found[1]["clean_text"] == f"{good}\n{other}"


def test_empty_table(spark):
    assert line_cleaning.clean_lines(spark.createDataFrame([], DOCUMENTS)).count() == 0
