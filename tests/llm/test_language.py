"""Tests for language identification: held-out accuracy and the effect of text, host and declared-language signals."""

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    SYLLABLES,
    make_documents_df,
    edge_case_rows,
    generate_text,
    table,
    with_clashing_columns,
)
from tillroll.llm import language
from tillroll.llm.corpus import is_held_out
from tillroll.llm.language import (
    document_evidence,
    identify_languages,
    filter_by_language,
    page_evidence,
)
from tillroll.llm.language_model import fit_language_model
from tillroll.llm.queries import language_id

# A word that is equally frequent in all three synthetic languages.
SHARED_LANGUAGE = "hy"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 400, tag).encode()[:2000].decode(errors="ignore"), tag)
        for n in range(9)
        for tag in SYLLABLES
    ]
    rows = [
        (n, f"{text}{f' {SHARED_LANGUAGE}' * 20}", tag)
        for n, (_, text, tag) in enumerate(rows)
    ]
    return fit_language_model(
        make_documents_df(
            spark, [*rows, (98, "untagged", None), (99, None, " AA")], lang=pa.string()
        )
    )


def collect_predictions(spark, model, rows) -> dict:
    evidence_df = make_documents_df(spark, rows, host=pa.string(), declared=pa.string())
    return {
        row.doc_id: row
        for row in identify_languages(
            with_clashing_columns(evidence_df), model
        ).collect()
    }


def test_metadata_resolves_ambiguous_text_without_overriding_clear_text(
    spark, model, monkeypatch
):
    monkeypatch.setitem(language.COUNTRY_SUFFIXES, "cc", ("zz",))
    rows = [
        (100 + n, generate_text(n, 40, "bb"), "one.host.test", "bb") for n in range(60)
    ]
    rows += [
        (200 + n, generate_text(n, 40, "cc"), f"site{n}.family.test", "cc")
        for n in range(60)
    ]
    rows += [
        (300 + n, generate_text(n, 40, "aa"), f"www.domain{n}.example", "aa")
        for n in range(60)
    ]
    cases = {
        1: (SHARED_LANGUAGE, "one.host.test", None, "bb"),
        2: (SHARED_LANGUAGE, "new.family.test", None, "cc"),
        3: (SHARED_LANGUAGE, "new.example", None, "aa"),
        4: (SHARED_LANGUAGE, "new.zz", None, "cc"),
        5: (SHARED_LANGUAGE, None, "BB", "bb"),
        6: (generate_text(6, 40, "aa"), "one.host.test", "bb", "aa"),
        7: (generate_text(7, 40, "cc"), None, "unheard of", "cc"),
    }
    preds = collect_predictions(
        spark,
        model,
        [
            *rows,
            *((n, *case[:3]) for n, case in cases.items()),
            (8, SHARED_LANGUAGE, None, None),
        ],
    )
    assert {n: (preds[n].language, preds[n].kept) for n in cases} == {
        n: (case[3], True) for n, case in cases.items()
    }
    assert not preds[8].kept


def test_rejects_texts_without_known_language(spark, model):
    rows = [
        (*row, None, None)
        for row in [
            *edge_case_rows(),
            (1, "совсем другой язык и другие буквы"),
            (2, "12 345"),
        ]
    ]
    preds = collect_predictions(spark, model, rows)
    assert {preds[n][1:] for n in (2, 9000, 9001, 9002, 9003, 9005)} == {
        ("und", 0, "und", False)
    }
    assert (
        preds[1].language,
        preds[1].kept,
        preds[None].language,
        preds[None].kept,
    ) == ("und", False, "aa", True)


def test_filter_keeps_only_requested_languages(spark, model):
    docs = [
        (1, generate_text(1, 30, "aa"), "s"),
        (2, generate_text(2, 30, "bb"), None),
        (3, None, "s"),
    ]
    docs = with_clashing_columns(make_documents_df(spark, docs, source=pa.string()))
    assert (
        filter_by_language(docs, model, ["bb"]).collect()
        == docs.filter("doc_id = 2").collect()
    )


def test_empty_tables(spark, model):
    assert collect_predictions(spark, model, []) == {}
    untrained = fit_language_model(make_documents_df(spark, [], lang=pa.string()))
    assert (
        collect_predictions(spark, untrained, [(1, "words", "host", "en")])[1].language
        == "und"
    )
    assert (
        filter_by_language(
            make_documents_df(spark, [(1, "words", "s")], source=pa.string()), untrained
        ).count()
        == 1
    )


def test_page_evidence_extracts_text_host_and_declared_language(spark):
    rows = [
        (
            "HTTPS://me@WWW.Site.test.:80/a?b",
            '<HTML id="x" xml:lang=\'DE-at\'><script>"</p>"</script>a&amp;<b>b</b>',
        ),
        ("no address", "<html data-slang=en><nav>menu</nav>a <!-- open to the end"),
        (None, None),
    ]
    pages = page_evidence(
        table(spark, rows, url=pa.string(), html=pa.string())
    ).collect()
    actual = {
        (page.host, page.declared, page.text and " ".join(page.text.split()))
        for page in pages
    }
    assert actual == {
        ("www.site.test", "de", "a b"),
        (None, None, "a"),
        (None, None, None),
    }


def test_held_out_accuracy(spark, medium_dir):
    docs_df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    preds_df = identify_languages(
        document_evidence(docs_df.drop("lang")),
        fit_language_model(docs_df.filter(~is_held_out())),
    )
    held_out_df = preds_df.join(docs_df.filter(is_held_out()), "doc_id")
    assert (
        held_out_df.selectExpr("avg(int(kept AND language = lang))").first()[0] >= 0.97
    )


def test_job_covers_documents_and_pages(spark, small_dir):
    input_counts = [
        spark.read.parquet(f"{small_dir}/{name}.parquet").count()
        for name in ("documents", "pages")
    ]
    output_counts = (
        language_id(spark, small_dir)
        .selectExpr("count(doc_id)", "count(page_id)", "count(*)")
        .first()
    )
    assert output_counts == (*input_counts, sum(input_counts))
