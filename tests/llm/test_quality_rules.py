"""Test quality metrics, language profiles and filtering against a pure-Python implementation."""

import codecs
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hearthwalk.llm import queries
from hearthwalk.llm.quality_rules import (
    assess_quality,
    jensen_shannon,
    filter_by_quality,
    fit_language_references,
)
from hearthwalk.llm.sentence_roles import count_roles
from tests.comparison import assert_rows, executed_plan
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    document,
    prose,
    sample_rows,
    table,
    split_words,
)
from tests.llm.paragraphs import INFLECTED_PROSE
from tests.llm.plain_quality import (
    expected_assessment,
    expected_metrics,
    expected_reference_profiles,
    plain_roles,
)

METRIC_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
CLEAN_DOCS = [
    document(n, prose(n, 30 + 5 * n, lang), lang)
    for n, lang in enumerate(["en", "de"] * 30)
]
# Prose in a synthetic language with no vocabulary overlap with the others.
FOREIGN_TEXT = codecs.encode(prose(301, 200), "rot13")
# Deliberately corrupted prose.
LOW_QUALITY_DOCS = [
    document(100, prose(100, 200).replace(" ", "### ")),
    document(101, prose(101, 200).upper()),
    document(102, " ".join(str(7919 * n) for n in range(200))),
    document(
        103, " ".join(word for word in split_words(prose(103, 600)) if len(word) > 5)
    ),
]

_draw = random.Random(0)
_KEYWORDS = (
    "cheap hotel deals best spa pool wifi booking holiday villa beach luxury apartment rent family"
    " flights discount last minute offers resort cottage chalet ski car insurance reviews weekend"
).split()
KEYWORD_LISTS = [
    " ".join(w for w in split_words(prose(n, 300)) if len(w) > 5) for n in range(25)
]
KEYWORD_LISTS += [" ".join(_draw.choices(_KEYWORDS, k=60 + 10 * n)) for n in range(25)]
NUMBER_TABLES = [
    " ".join(str(_draw.randrange(10**5)) for _ in range(300)) for _ in range(50)
]
# Synthetic sentences in a script without spaces.
UNSPACED_TEXTS = [
    "\n".join(
        "".join(map(chr, _draw.sample(range(0x4E00, 0x5200), 20))) + "。"
        for _ in range(60)
    )
    for _ in range(60)
]
# Written for these tests, in languages absent from the rest of the test corpus.
RARE_LANGUAGES = {
    "nl": "Het huis ligt aan de rand van het dorp en heeft een grote tuin. In de zomer kun je op"
    " het terras zitten en naar de bergen kijken. De keuken is klein, maar er is een oven en een"
    " tafel voor zes personen. Wie met de trein komt, wordt door de eigenaar opgehaald.",
    "fi": "Mökki on järven rannalla, ja sen pihassa on vanha sauna. Kesällä vesi on lämmintä, ja"
    " lapset voivat uida koko päivän. Keittiö on pieni, mutta siellä on uuni ja jääkaappi. Lähin"
    " kauppa on kymmenen kilometrin päässä, ja se on auki joka päivä. Talvella tie on usein"
    " liukas, ja vieraiden kannattaa ajaa hitaasti.",
    "ru": "Дом стоит на берегу реки, и из окна видно лес. Летом в саду цветут яблони, а в реке"
    " можно купаться. На первом этаже есть кухня и гостиная, на втором две спальни. Хозяйка живёт"
    " в соседней деревне и всегда рада гостям. До станции можно доехать на автобусе или на такси.",
    "vi": "Ngôi nhà nằm gần biển và có một khu vườn nhỏ. Trong nhà có hai phòng ngủ, một phòng"
    " khách và một nhà bếp. Từ phòng khách có thể nhìn thấy biển và những con thuyền của người"
    " dân. Chủ nhà là một người rất thân thiện và luôn giúp khách tìm đường ra biển.",
}


def make_labelled_docs(first_id, texts, lang):
    return [document(first_id + n, text, lang) for n, text in enumerate(texts)]


def assert_matches_reference(actual, rows):
    references = expected_reference_profiles(rows)
    expected = [expected_assessment(*row[:3], references) for row in rows]

    def normalize_row(row):
        distances = (None if d is None else 1 + d * d for d in row[10:12])
        return (*row[:10], *distances)

    assert_rows(list(map(normalize_row, actual)), list(map(normalize_row, expected)))


def test_jensen_shannon_ranges_from_zero_to_one():
    distributions = np.array([[1, 0], [0, 1], [0.5, 0.5]])
    assert jensen_shannon(distributions, np.array([1, 0])) == pytest.approx(
        [0, 1, 0.311278], abs=1e-6
    )


def test_metrics_for_edge_case_documents(spark):
    nine_gram = "a b c d e f g h i"
    rows = [
        *EDGE_CASE_DOCUMENTS,
        document(1, "a <b>\n\n \na <b>\na <b> \n\na <b>\n \n|"),
        document(2, "x " * 8),
        document(3, "x " * 9),
        document(4, f"{nine_gram} {prose(4, 42)} {nine_gram}"),
        document(5, f"{nine_gram} {prose(4, 41)} {nine_gram}"),
    ]
    result = assess_quality(table(spark, rows), []).collect()
    assert_rows(
        [row[:7] for row in result], [expected_metrics(*row[:2]) for row in rows]
    )
    assert all(row.kept != row.base_failed for row in result)
    assert {row.doc_id for row in result if row.kept} & {4, 5} == {4}


def test_filter_drops_only_low_quality_docs_despite_many_duplicates(large):
    duplicates = [document(200 + n, LOW_QUALITY_DOCS[3][1]) for n in range(50)]
    mislabelled = document(300, prose(300, 200, "de"))
    unknown = document(301, FOREIGN_TEXT, "xx")
    docs = table(
        large,
        [
            *CLEAN_DOCS,
            *LOW_QUALITY_DOCS,
            *duplicates,
            mislabelled,
            unknown,
            *EDGE_CASE_DOCUMENTS,
        ],
    )
    references = fit_language_references(docs)
    assert [reference.lang for reference in references] == ["de", "en", "xx"]
    assert {"der", "und"} <= references[0].word_shares.keys()

    filtered = filter_by_quality(docs, references)
    assert filtered.dtypes == docs.dtypes
    expected_ids = [*range(60), 300, 301, -7, -9, -9, -9, -10, -10, None, None]
    assert_rows(filtered.select("doc_id"), [(doc_id,) for doc_id in expected_ids])


@pytest.mark.parametrize("copies", [2, 50])
def test_language_references_count_duplicates_once(spark, copies):
    duplicates = [document(200 + n, prose(200, 300)) for n in range(copies)]
    references = fit_language_references(table(spark, CLEAN_DOCS + duplicates))
    assert references == fit_language_references(
        table(spark, CLEAN_DOCS + duplicates[:1])
    )
    assert references != fit_language_references(table(spark, CLEAN_DOCS))


def test_language_without_reference_falls_back_to_generic_profile(spark):
    low_quality = [
        document(doc_id, text, "de") for doc_id, text, *_ in LOW_QUALITY_DOCS[:3]
    ]
    foreign = [document(301, FOREIGN_TEXT, "xx"), document(302, FOREIGN_TEXT, None)]
    english = [document(303, FOREIGN_TEXT), document(304, prose(304, 4000))]
    docs = table(spark, CLEAN_DOCS + low_quality + foreign + english)
    references = fit_language_references(docs, max_languages=1)
    assert [reference.lang for reference in references] == ["en"]
    filtered = filter_by_quality(docs, references).select("doc_id")
    assert_rows(filtered, [(doc_id,) for doc_id in (*range(60), 301, 302, 304)])


EXTRA_DOCS_BY_CASE = {
    "nothing": [],
    "a script without spaces": make_labelled_docs(2000, UNSPACED_TEXTS, "zh"),
    "words run together": make_labelled_docs(
        2000, [row[1].replace(" t", "t") for row in CLEAN_DOCS], "run"
    ),
    "tables without a language": make_labelled_docs(2000, NUMBER_TABLES[:8], None),
    "tables as a language": make_labelled_docs(2000, NUMBER_TABLES, "zxx"),
    "shouting as a language": make_labelled_docs(
        2000, [row[1].upper() for row in CLEAN_DOCS], "EN"
    ),
    "lists with a little prose as a language": make_labelled_docs(
        2000,
        [f"{prose(n, 90)} {words}" for n, words in enumerate(KEYWORD_LISTS[:25])],
        "ads",
    ),
}


@pytest.mark.parametrize("addition", EXTRA_DOCS_BY_CASE)
def test_filter_drops_low_quality_docs_for_any_language_label_or_mix(spark, addition):
    low_quality_texts = (
        KEYWORD_LISTS + NUMBER_TABLES + [row[1] for row in LOW_QUALITY_DOCS]
    )
    rows = [
        row
        for lang in ("en", "xx", None)
        for row in make_labelled_docs(1000, low_quality_texts, lang)
    ]
    clean_rows = CLEAN_DOCS + make_labelled_docs(
        500, [prose(n, 200) for n in range(500, 520)], None
    )
    docs = table(spark, clean_rows + rows + EXTRA_DOCS_BY_CASE[addition])
    filtered = filter_by_quality(docs, fit_language_references(docs)).filter(
        "doc_id < 2000"
    )
    assert_rows(filtered.select("doc_id"), [row[:1] for row in clean_rows])


@pytest.mark.parametrize("named", [True, False])
def test_keeps_rare_language_prose_with_or_without_language_label(spark, named):
    samples = [*RARE_LANGUAGES.items(), ("xx", FOREIGN_TEXT), ("zh", UNSPACED_TEXTS[0])]
    rows = [
        document(n, text, lang if named else None)
        for n, (lang, text) in enumerate(samples, 1000)
    ]
    docs = table(
        spark, CLEAN_DOCS + rows + make_labelled_docs(2000, KEYWORD_LISTS, "xx")
    )
    actual = assess_quality(docs, fit_language_references(docs)).filter(
        "kept AND doc_id >= 1000"
    )
    scripts = "LATIN LATIN CYRILLIC LATIN LATIN CJK".split()
    expected = [
        (doc_id, script, None if lang == "xx" else lang, script != "CJK")
        for (doc_id, _, lang, *_), script in zip(rows, scripts)
    ]
    has_word_distance = "word_distance IS NOT NULL"
    assert_rows(
        actual.selectExpr("doc_id", "script", "reference", has_word_distance), expected
    )


def make_word_lists(text):
    """Build five kinds of deliberately low-quality word list from ``text``."""
    words = [word.strip(".,").lower() for word in split_words(text)]
    repeated_keywords = random.Random(0).choices(sorted(words, key=len)[-12:], k=96)
    return [
        " ".join(words),
        " ".join(words).capitalize() + ".",
        *(
            " ".join(
                apply_case(sep.join(tokens[n : n + 8])) + "."
                for n in range(0, len(tokens), 8)
            )
            for tokens, sep, apply_case in [
                (words, ", ", str.capitalize),
                (words, " | ", str.title),
                (repeated_keywords, " ", str.capitalize),
            ]
        ),
    ]


@pytest.mark.parametrize("named", [True, False])
def test_keeps_prose_without_function_words_and_drops_word_lists(spark, named):
    rows = list(CLEAN_DOCS)
    for n, (lang, text) in enumerate(INFLECTED_PROSE.items()):
        rows.append(document(1000 + n, text, lang if named else None))
        rows += make_labelled_docs(
            2000, make_word_lists(text) + KEYWORD_LISTS, lang if named else None
        )
    docs = table(spark, rows)
    actual = assess_quality(docs, fit_language_references(docs)).collect()
    has_role_distance = {
        row.doc_id: row.role_distance is not None for row in actual if row.kept
    }
    assert has_role_distance == {
        n: n >= 1000 for n in (*range(60), *range(1000, 1000 + len(INFLECTED_PROSE)))
    }
    assert_matches_reference(actual, rows)


def test_count_roles_matches_hand_computed_values():
    expected = {
        "Dogs chase e.g. cats. Birds sing loudly!": [7, 0, 0, 0],
        "Dogs chase kittens. birds sing loudly. Yes. Fish swim": [0, 9, 0, 0],
        "Buy apples, pears, plums. Home About Contact.": [0, 0, 7, 0],
        "Cheap rooms beat cheap flats.": [4, 0, 0, 1],
        "ბავშვები ეზოში თამაშობენ.": [3, 0, 0, 0],
        "": [0, 0, 0, 0],
    }
    assert count_roles(pa.array(list(expected))).tolist() == list(expected.values())


def test_count_roles_matches_reference_implementation():
    texts = [
        *INFLECTED_PROSE.values(),
        *KEYWORD_LISTS,
        *(row[1] or "" for row in EDGE_CASE_DOCUMENTS),
    ]
    texts += [
        word_list
        for text in INFLECTED_PROSE.values()
        for word_list in make_word_lists(text)
    ]
    assert count_roles(pa.array(texts)).tolist() == list(map(plain_roles, texts))


def test_mixed_corpus_assessment_matches_reference_implementation(large):
    rows = (
        CLEAN_DOCS
        + LOW_QUALITY_DOCS
        + EDGE_CASE_DOCUMENTS
        + [row for rows in EXTRA_DOCS_BY_CASE.values() for row in rows[:9]]
    )
    rows += [document(3000, text, lang) for lang, text in RARE_LANGUAGES.items()]
    for lang in ("en", "nl", None):
        rows += make_labelled_docs(
            4000,
            [*RARE_LANGUAGES.values(), prose(7, 90, "de"), UNSPACED_TEXTS[0]],
            lang,
        )
    docs = table(large, rows)
    assert_matches_reference(
        assess_quality(docs, fit_language_references(docs)).collect(), rows
    )


def test_word_distance_check_applies_to_smallest_of_many_languages(spark):
    langs = [f"l{n:03}" for n in range(230)]
    texts = [prose(n, 2400 - n) for n in range(230)]
    # The last and smallest synthetic language has no vocabulary overlap with the others.
    texts[-1] = codecs.encode(texts[-1], "rot13")
    clean_rows = list(map(document, range(230), texts, langs))
    keyword_lists = [
        document(1000 + n, LOW_QUALITY_DOCS[3][1], lang) for n, lang in enumerate(langs)
    ]
    references = fit_language_references(table(spark, clean_rows))
    rows = assess_quality(
        table(spark, clean_rows + keyword_lists), references
    ).collect()
    assert sum(row.kept for row in rows if row.doc_id >= 1000) == 0
    assert all(
        row.kept and row.word_distance < 0.01 for row in rows if row.doc_id < 1000
    )
    assert [reference.lang for reference in references] == langs


def test_language_labels_are_optional_and_references_ignore_partitioning(spark):
    docs = table(
        spark,
        [
            document(doc_id, text, None)
            for doc_id, text, *_ in CLEAN_DOCS[::2] + LOW_QUALITY_DOCS
        ],
    )
    references = fit_language_references(docs)
    assert references == [] and filter_by_quality(docs, references).count() == 30
    labelled_docs = table(spark, CLEAN_DOCS + LOW_QUALITY_DOCS)
    assert fit_language_references(labelled_docs) == fit_language_references(
        labelled_docs.coalesce(1)
    )


def test_empty_input_returns_no_references_or_rows(spark):
    assert fit_language_references(table(spark, [])) == []
    assert assess_quality(table(spark, []), []).collect() == []


def test_quality_verdicts_query_matches_labels_in_single_pass(spark, medium_folder):
    verdicts = queries.quality_verdicts(spark, medium_folder)
    rows = verdicts.collect()
    plan = executed_plan(verdicts)
    assert verdicts.columns[:7] == METRIC_COLUMNS
    assert plan.count("over_slices(") == 1 and "Exchange" not in plan
    docs = sample_rows(medium_folder, "documents")
    assert_matches_reference(
        rows, [(doc["doc_id"], doc["text"], doc["lang"]) for doc in docs]
    )

    label_by_id = {
        row["doc_id"]: row["quality"] for row in sample_rows(medium_folder, "labels")
    }
    confusion_matrix = Counter(
        (label_by_id.get(row.doc_id), row.kept) for row in rows if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_drops_sample_text_without_short_words_for_any_language_label(
    spark, medium_folder
):
    rows = [tuple(row.values()) for row in sample_rows(medium_folder, "documents")]
    words = [
        w for row in rows if row[2] == "en" for w in re.findall(r"\b[a-z]{4,}", row[1])
    ]
    word_lists = [
        " ".join(random.Random(n).choices(words, k=60 + 10 * n)) for n in range(50)
    ]
    rows += [
        row
        for lang in ("en", "xx", None)
        for row in make_labelled_docs(-100, word_lists, lang)
    ]
    rows += make_labelled_docs(10**6, UNSPACED_TEXTS, "zh") + make_labelled_docs(
        -9, NUMBER_TABLES[:8], None
    )
    docs = table(spark, rows)
    assert (
        filter_by_quality(
            docs.filter("doc_id < 0"), fit_language_references(docs)
        ).count()
        == 0
    )
