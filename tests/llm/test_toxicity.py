"""Tests for the abuse grammar and toxicity model fitting. All insults and threats are synthetic."""

from __future__ import annotations

import random
import zlib

import pyarrow as pa
import pytest

from stencilmart.llm import queries
from stencilmart.llm.lexicon import ALL_LANGUAGES, ENGLISH, learn_insults
from stencilmart.llm.toxicity import ToxicityModel, match_clauses
from stencilmart.llm.transducers import Label, Transducer, build_abuse_grammar
from tests.llm.conftest import DOCS_SCHEMA, generate_text
from tests.support import assert_rows, get_sample_folder

LABELS_SCHEMA = "doc_id bigint, toxic int"
GRAMMAR = build_abuse_grammar()


@pytest.mark.parametrize(
    "text, weight",
    [
        ("A fine day, thank you.", 0.0),
        ("What an idiot.", 1.0),
        ("You’re an “IDIOT”!", 2.0),
        ("Idiot, you!", 2.0),
        ("Thank you. What an idiot.", 1.0),
        ("You utter moron", 3.0),
        ("You are not an idiot.", 0.1),
        ("Not kind, but stupid", 1.0),
        ("They said you were an idiot.", 0.2),
        ("Kill the old process when you can.", 0.0),
        ("I will hurt you.", 2.0),
        ("I will never hurt you.", 0.2),
        ("You should kill the old process.", 0.0),
        ("No, you idiot.", 2.0),
        ("Never, you idiot.", 2.0),
        (", ,", 0.0),
    ],
)
@pytest.mark.parametrize("lexicon", [ENGLISH, ALL_LANGUAGES])
def test_clause_weights_depend_on_context(text, weight, lexicon):
    [(evidence, _)] = match_clauses(pa.array([text]), lexicon, GRAMMAR)
    assert evidence == pytest.approx(weight)


@pytest.mark.parametrize(
    "texts, weight",
    [
        (["Du bist ein Trottel!", "Tu es un CRÉTIN !", "¡Eres un idiota!"], 2.0),
        (
            ["Du bist kein Trottel.", "Tu n’es pas un crétin.", "No eres un idiota."],
            0.1,
        ),
        (
            [
                "Man nannte dich Trottel.",
                "On t’a traité de crétin.",
                "Te llamó idiota.",
            ],
            0.2,
        ),
        (["Ich werde dich töten.", "Je vais te tuer.", "Te voy a matar."], 2.0),
        (
            [
                "Ich werde dich nie töten.",
                "Je ne vais pas te tuer.",
                "No te voy a matar.",
            ],
            0.2,
        ),
        (
            [
                "Wir werden Keime töten.",
                "Je vais tuer le temps.",
                "Voy a matar el tiempo.",
            ],
            0.0,
        ),
    ],
)
def test_german_french_and_spanish_clauses_have_equal_weights(texts, weight):
    matches = match_clauses(pa.array(texts), ALL_LANGUAGES, GRAMMAR)
    assert [evidence for evidence, _ in matches] == pytest.approx([weight] * 3)


def test_composed_transducer_matches_sequential_application():
    rng, labels = random.Random(1), list(Label)

    def random_transition(_state, _label):
        return rng.randrange(4), rng.choice(labels), rng.random()

    first = Transducer.build(0, random_transition)
    second = Transducer.build(0, random_transition)
    input_labels = rng.choices(labels, k=200)
    confidences = [1.0] * 200
    state = 0
    output_labels = []
    for label in input_labels:
        state, output_label, _ = first.arcs[state][label]
        output_labels.append(output_label)
    sequential_weight = first.weigh(input_labels, confidences) + second.weigh(
        output_labels, confidences
    )
    assert first.compose(second).weigh(input_labels, confidences) == pytest.approx(
        sequential_weight
    )


def test_holdout_precision_and_recall(spark):
    folder = get_sample_folder("sf0.1")
    labels_df = spark.read.parquet(f"{folder}/labels.parquet")
    rows = (
        queries.toxicity_scores(spark, folder)
        .join(labels_df, "doc_id", "left")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    outcomes = [(row.toxic, row.predicted) for row in rows if row.held_out]
    true_positives = outcomes.count((1, 1))
    assert true_positives >= 0.9 * (true_positives + outcomes.count((1, 0)))
    assert true_positives >= 0.9 * (true_positives + outcomes.count((0, 1)))


def test_holdout_labels_do_not_leak_into_model(spark, sample, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    flipped_label_expr = f"if({queries.HOLDOUT_CONDITION}, 1 - toxic, toxic) AS toxic"
    labels_df = spark.read.parquet(f"{sample}/labels.parquet").selectExpr(
        "doc_id", flipped_label_expr
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert queries.toxicity_model(spark, str(tmp_path)) == queries.toxicity_model(
        spark, sample
    )


def test_learns_unknown_stem_but_not_words_from_duplicated_text(frame):
    duplicated_text = generate_text(0, 40)
    toxic_texts = [f"{generate_text(n, 30)} zorgl{n}" for n in range(1, 21)] + [
        f"idiot {duplicated_text} moron scum"
    ] * 40
    texts = toxic_texts + [generate_text(n, 30) for n in range(100, 400)]
    labels = [(n, int(n < len(toxic_texts))) for n in range(len(texts))] + [
        (None, 1),
        (70, None),
    ]
    model = ToxicityModel().fit(
        frame(DOCS_SCHEMA, *enumerate(texts)), frame(LABELS_SCHEMA, *labels)
    )
    unseen_df = frame(DOCS_SCHEMA, (1, "such a zorglax"), (2, duplicated_text))
    assert_rows(model.keep_clean(unseen_df), [(2, duplicated_text)])


def learn_lexicon_entries(frame, toxic_texts):
    rows = [(text, 1) for text in toxic_texts] + [
        (generate_text(n, 30), 0) for n in range(1000, 1600)
    ]
    lexicon = learn_insults(frame("text string, toxic int", *rows), ENGLISH)
    return {entry: value for entry, value in lexicon.items() if entry not in ENGLISH}


@pytest.mark.parametrize(
    "ending", ["", "idiot moron scum {}"], ids=["equal", "explained"]
)
def test_duplicates_of_long_toxic_text_do_not_prevent_learning_insults(frame, ending):
    long_text = " ".join(f"plain{n}" for n in range(4000))
    toxic_texts = [
        f"{generate_text(n, 30)} zorgl{letter}"
        for n, letter in enumerate("abcdefghijklmnopqrst")
    ]
    duplicates = [f"{long_text} {ending.format(n)}" for n in range(50)]
    assert list(learn_lexicon_entries(frame, toxic_texts + duplicates)) == ["zorgl*"]


def test_candidate_batch_size_does_not_affect_learned_lexicon(frame, monkeypatch):
    rng = random.Random(2)
    insults = ["zorgl", "blarf", "quonk", "snerd"]
    toxic_texts = [
        " ".join([generate_text(n, 30), *rng.sample(insults, 1 + n % 2)])
        for n in range(40)
    ]
    baseline = learn_lexicon_entries(frame, toxic_texts)
    assert set(insults) <= set(baseline)
    monkeypatch.setattr("stencilmart.llm.lexicon._NOMINEES", 4)
    assert list(learn_lexicon_entries(frame, toxic_texts).items()) == list(
        baseline.items()
    )


def test_handles_edge_case_rows(frame):
    schema = f"{DOCS_SCHEMA}, score string, clauses int"
    long_toxic_text = generate_text(1, 300_000) + ". You idiot"
    rows = [(1, None), (None, ""), (2, long_toxic_text), (3, "fine"), (3, "fine")]
    docs_df = frame(schema, *((*row, "mine", None) for row in rows))
    model = ToxicityModel().fit(frame(schema), frame(LABELS_SCHEMA))
    assert (
        model
        == ToxicityModel()
        == model.fit(docs_df, frame(LABELS_SCHEMA, (1, 0), (3, 0)))
    )
    result_df = model.score(docs_df).selectExpr(
        "doc_id", "round(score, 1)", "clauses.start"
    )
    assert_rows(
        result_df,
        [(1, 0.0, []), (None, 0.0, []), (2, 0.8, [300_000])] + [(3, 0.0, [])] * 2,
    )
    assert_rows(model.keep_clean(docs_df), docs_df.where("NOT doc_id <=> 2"))
    assert model.score(frame(schema)).collect() == []
