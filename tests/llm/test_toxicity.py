from clickpulse.llm import toxicity
from clickpulse.llm.common import documents
from clickpulse.sources.tables import read_table
from tests.llm.helpers import DOCUMENTS, ODD_TEXTS, frame, made_up


def evidence_by_hand(text, weights, exceptions):
    """Every word against every entry and phrase."""
    words = toxicity.folded(text, toxicity.Folding()).split()
    innocent = set()
    for phrase in exceptions:
        parts = phrase.split()
        for k in range(len(words)):
            if words[k:k + len(parts)] == parts:
                innocent |= set(range(k, k + len(parts)))
    longest = [max((e for e in weights if w.startswith(e)), key=len, default=None) for w in words]
    return sum(weights[e] for k, e in enumerate(longest) if e and k not in innocent), len(words)


def test_disguised_words_and_exceptions():
    weights = {"clown": 1.0, "clownish": 3.0, "idiot": 2.0, "trash": 4.0}
    known = toxicity.Lexicon(weights, ("clown fish", "trash can"))
    texts = {"A clown.": 1, "ClOwN fish, clown-fish": 0, "id1ot IDIÖT іdiоt!": 6, "clownish trash cans": 7, "Trash can": 0,
             "misidiot": 0, "": 0}
    for text, want in texts.items():
        assert known.evidence(text)[0] == want
    for text in [*texts, *filter(None, ODD_TEXTS), *(" ".join(t) for t in zip(texts, list(texts)[1:]))]:
        assert known.evidence(text) == evidence_by_hand(text, weights, ("clown fish", "trash can"))


def test_held_out_labels_are_told_apart(spark):
    # Made-up words stand for insults; they also occur once among the clean texts.
    plain = made_up(600, vocabulary=300)
    texts = [t + f" you zorbling {t[:3]} quaxter" if k % 4 == 0 else t for k, t in enumerate(plain)] + ODD_TEXTS
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(600)] + [(601, None)], "doc_id long, toxic int")
    rows = toxicity.toxicity_scores(frame(spark, texts), labels).collect()
    assert len(rows) == len(texts) and all(0 <= r["score"] <= 1 for r in rows)
    tested = [r for r in rows if r["held_out"] and r["doc_id"] < 600]
    assert len(tested) > 80 and all(r["predicted"] == (r["doc_id"] % 4 == 0) for r in tested)


def test_report_of_a_folder(spark, odd_dir):
    assert toxicity.document_toxicity(spark, odd_dir).count() == documents(spark, odd_dir).count()


def test_without_documents_or_labels(spark, small_dir):
    labels = read_table(spark, small_dir, "labels")
    assert toxicity.toxicity_scores(spark.createDataFrame([], DOCUMENTS), labels).count() == 0
    scores = toxicity.toxicity_scores(frame(spark, ["a", None]), labels.where("toxic is null")).collect()
    assert [r["score"] for r in scores] == [0.5, 0.5]
