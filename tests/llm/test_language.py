"""Tests for language identification on held-out documents and edge cases."""

import zlib

from shelfline.llm import language, queries
from tests import plain
from tests.llm.support import documents, generate_text
from tests.support import collect_sorted_rows

LABELLED_SCHEMA = "doc_id long, text string, lang string"

# Syllables for the synthetic languages. The first language is written in two scripts.
LATIN = "ba do ki lu me no pa ri"
CYRILLIC = "ба до ки лу ме но па ри"
OTHER_LANGUAGE_SYLLABLES = "sch ung ei ver ach tz ge"


def test_held_out_accuracy(spark, medium_data):
    docs_by_id = {row["doc_id"]: row for row in plain.read(medium_data, "documents")}
    high_quality_ids = {
        row["doc_id"] for row in plain.read(medium_data, "labels") if row["quality"]
    }
    predictions = queries.document_languages(spark, medium_data).collect()
    assert sorted(row.doc_id for row in predictions) == list(docs_by_id)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        and 0 <= row.score <= 1
        for row in predictions
    )
    is_correct = [
        row.lang_pred == docs_by_id[row.doc_id]["lang"]
        for row in predictions
        if row.held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)
    assert sum(
        row.rejected for row in predictions if row.doc_id in high_quality_ids
    ) <= 0.01 * len(high_quality_ids)


def test_multiple_scripts_rejection_and_edge_cases(spark):
    language_specs = [(LATIN, "aa"), (CYRILLIC, "aa"), (OTHER_LANGUAGE_SYLLABLES, "bb")]
    training_rows = [
        (
            n,
            generate_text(n, 20 + n, language_specs[n % 3][0]),
            language_specs[n % 3][1],
        )
        for n in range(120)
    ]
    training_rows += [
        (None, None, "aa"),
        (1, "12345", "cc"),
        (2, generate_text(1, 9), None),
        *training_rows[:3],
    ]
    model = language.train_language_model(
        documents(spark, training_rows, LABELLED_SCHEMA), sample_per_language=50
    )
    assert set(model.languages) == {"aa", "bb"} and model.languages.count("aa") > 1

    expected = {
        generate_text(900, 60, LATIN).upper(): ("aa", False),
        generate_text(901, 60, CYRILLIC): ("aa", False),
        f"{generate_text(902, 300, LATIN)} {generate_text(903, 100_000, OTHER_LANGUAGE_SYLLABLES)}": (
            "bb",
            False,
        ),
        None: ("und", True),
        "": ("und", True),
        "12 + 3 ½ ́": ("und", True),
    }
    unseen_script_text = generate_text(904, 60, "θα λο μη πε ρι σω")
    docs_df = documents(
        spark,
        [(None, text) for text in [*expected, unseen_script_text, unseen_script_text]],
    )
    actual = collect_sorted_rows(
        language.identify_languages(docs_df, model), "text", "lang_pred", "rejected"
    )
    assert {
        text: (lang, rejected)
        for text, lang, rejected in actual
        if text != unseen_script_text
    } == expected
    assert [
        (lang != "und", rejected)
        for text, lang, rejected in actual
        if text == unseen_script_text
    ] == [(True, True)] * 2
    accepted_df = language.drop_rejected(docs_df, model)
    assert accepted_df.dtypes == docs_df.dtypes and accepted_df.count() == 3


def test_train_and_identify_matches_separate_steps(spark):
    language_specs = [
        (LATIN, "aa"),
        (OTHER_LANGUAGE_SYLLABLES, "bb"),
        (OTHER_LANGUAGE_SYLLABLES, None),
    ]
    rows = [
        (
            n,
            generate_text(n, 20 + n, language_specs[n % 3][0]),
            language_specs[n % 3][1],
        )
        for n in range(90)
    ]
    rows += [
        (None, None, "aa"),
        (90, "", "bb"),
        (91, "12345", "cc"),
        (92, generate_text(92, 60, CYRILLIC), None),
        *rows[:3],
    ]
    docs_df = documents(
        spark, [*rows, (93, generate_text(93, 100_000, LATIN), None)], LABELLED_SCHEMA
    )
    one_step_df = language.train_and_identify(docs_df)
    two_step_df = language.identify_languages(
        docs_df, language.train_language_model(docs_df)
    )
    assert collect_sorted_rows(one_step_df) == collect_sorted_rows(
        two_step_df, *one_step_df.columns
    )
    assert collect_sorted_rows(one_step_df.where("rejected"), "doc_id") == [
        (None,),
        (90,),
        (91,),
        (92,),
    ]


def test_empty_input_returns_no_predictions(spark):
    assert language.train_and_identify(documents(spark, [], LABELLED_SCHEMA)).isEmpty()


def test_ties_are_broken_alphabetically(spark):
    docs_df = documents(
        spark, [(1, "same words", "zz"), (2, "same words", "yy")], LABELLED_SCHEMA
    )
    assert (
        collect_sorted_rows(
            language.identify_languages(
                docs_df, language.train_language_model(docs_df)
            ),
            "lang_pred",
        )
        == [("yy",)] * 2
    )


def test_without_labels_only_texts_without_letters_are_rejected(spark):
    docs_df = documents(spark, [(1, "words", None), (2, "42", None)], LABELLED_SCHEMA)
    predictions_df = language.identify_languages(
        docs_df, language.train_language_model(docs_df)
    )
    assert collect_sorted_rows(
        predictions_df, "doc_id", "lang_pred", "score", "rejected"
    ) == [(1, "und", 0, False), (2, "und", 0, True)]
    assert collect_sorted_rows(language.train_and_identify(docs_df)) == [
        (1, "und", 0, False),
        (2, "und", 0, True),
    ]
