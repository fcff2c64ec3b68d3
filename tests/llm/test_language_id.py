"""Languages of small made-up pages, odd ones included."""

from __future__ import annotations

from pyspark.sql import functions as F

from branchwise.llm import language_id

ENGLISH = "the weather in the north was cold and the ships stayed in the harbour for three days"
GERMAN = "das wetter im norden war kalt und die schiffe blieben für drei tage in dem hafen"


def test_evidence_is_fused(spark):
    known = spark.createDataFrame([(ENGLISH, "en"), (GERMAN, "de"), (None, "de"), ("x", None)], "text string, lang string")
    model = language_id.fit_text_model(known)
    rows = [(k, "http://a.example/", f"<html lang='en'><p>{ENGLISH[k:]}</p>") for k in range(10)]
    rows += [(10 + k, "http://b.example/", f'<html lang="de"><script>the the the</script>{GERMAN[k:]}') for k in range(10)]
    # No text: host and declaration decide. A wrong declaration does not outweigh a clear text.
    rows += [(20, "http://b.example/x", "<html lang=de></html>"), (21, "http://a.example/", f"<html lang=de>{ENGLISH}"), (22, None, None), (22, "", "")]
    found = language_id.identify_languages(spark.createDataFrame(rows, "page_id long, url string, html string"), *model).collect()
    assert len(found) == len(rows)
    language = {r.page_id: r.language for r in found}
    assert all(language[k] == "en" for k in [*range(10), 21])
    assert all(language[k] == "de" for k in range(10, 21))
    assert language_id.identify_languages(spark.createDataFrame([], "page_id long, url string, html string"), *model).count() == 0


def test_rare_languages_are_learnt_beside_many_copies(spark):
    rows = spark.range(20_000).selectExpr(f"if(id % 3 = 0, '{ENGLISH}', concat('{ENGLISH} ', id)) as text", "'en' as lang")
    rare = spark.createDataFrame([(GERMAN, "de"), (GERMAN * 200, "nl")], "text string, lang string")
    languages, frequencies = language_id.fit_text_model(rows.unionByName(rare))
    assert languages == ["de", "en", "nl"] and frequencies.shape[0] == 3


def test_unclosed_markup_takes_linear_time(spark):
    """A script that is never closed takes the rest of the page, as in a browser."""
    pages = ["Hello <b>you</b><script>var a = 1;</script> there<!-- note --> and <style>b {}</style>all",
             "before " + "<script " * 200_000, "before " + "<!-- " * 200_000, "a < b " * 50_000]
    table = spark.createDataFrame([(k, page) for k, page in enumerate(pages)], "page_id long, html string")
    texts = [r[0].split() for r in table.orderBy("page_id").select(F.regexp_replace("html", language_id.MARKUP, " ")).collect()]
    assert texts[:3] == [["Hello", "you", "there", "and", "all"], ["before"], ["before"]] and len(texts[3]) == 150_000
