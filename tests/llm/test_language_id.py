"""Tests for language identification. All pages and hosts are synthetic."""

from __future__ import annotations

from feedloom.llm.language_id import UNDETERMINED, identify_languages
from feedloom.llm.language_model import fit_text_model
from feedloom.llm.tables import SCHEMAS
from feedloom.operators.frames import create_local_df
from tests.llm.corpus import make_documents, prose
from tests.support import collect_sorted


def make_html_page(text: str, declared_lang: str = "") -> str:
    return f'<html lang="{declared_lang}"><script>var the = "ing";</script><nav>the and</nav><p>{text}</p></html>'


def test_prefers_text_and_falls_back_to_metadata(spark):
    training = [
        make_documents(spark, [None, *(prose(n, 200, lang) for n in range(9))], lang)
        for lang in ("en", "de")
    ]
    model = fit_text_model(
        training[0]
        .union(training[1])
        .union(make_documents(spark, ["unlabelled"], None))
    )
    sites = [("en", f"s{n}.example") for n in range(30)] + [
        ("de", f"s{n}.de") for n in range(10)
    ]
    sites += [("de", "blog.heim.example")] * 10
    crawl = [
        (f"https://{host}/", make_html_page(prose(99 + n, 40, lang), lang), lang)
        for n, (lang, host) in enumerate(sites)
    ]
    crawl += [
        ("https://s1.de/lying", make_html_page(prose(7, 9000), "de"), "en"),
        ("HTTPS://me@Blog.Heim.Example:8080/host", "", "de"),
        ("https://shop.heim.example/domain", None, "de"),
        ("https://unseen.de/suffix", make_html_page("42"), "de"),
        (None, make_html_page("", "de-AT"), "de"),
        (None, None, "en"),
    ]
    rows = [(n, url, html) for n, (url, html, _) in enumerate(crawl)]
    pages = create_local_df(spark, SCHEMAS["pages"], [*rows, rows[-1]]).selectExpr(
        "*", "1 AS lang", "2 AS host"
    )
    actual = collect_sorted(
        identify_languages(pages, model),
        "page_id",
        "lang",
        "probability BETWEEN 0.5 AND 1",
    )
    assert (
        actual[:-1] == [(n, lang, True) for n, (*_, lang) in enumerate(crawl)]
        and actual[-1] == actual[-2]
    )
    assert identify_languages(pages.limit(0), model).count() == 0


def test_empty_model_returns_undetermined(spark):
    pages = create_local_df(
        spark, SCHEMAS["pages"], [(None, "x.example", make_html_page("words"))]
    )
    assert collect_sorted(
        identify_languages(pages, fit_text_model(make_documents(spark, []))), "lang"
    ) == [(UNDETERMINED,)]
