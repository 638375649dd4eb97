"""Learned operators: accuracy on documents they did not learn from, and odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidewater.llm import jobs, language, quality, secret_scan, toxicity


def accuracy(spark, scored, label):
    labels = jobs.table(spark, data_dir("sf0.01"), "labels").select("doc_id", F.col(label).alias("label"))
    rows = scored.where("held_out").join(labels, "doc_id").collect()
    return sum(r.predicted == r.label for r in rows) / len(rows)


def test_quality_ranks_held_out_documents(spark):
    assert accuracy(spark, jobs.quality_scores_job(spark, data_dir("sf0.01")), "quality") > 0.95


def test_toxicity_finds_held_out_documents(spark):
    assert accuracy(spark, jobs.toxicity_scores_job(spark, data_dir("sf0.01")), "toxic") > 0.93


def test_languages_of_held_out_documents(spark):
    docs = jobs.table(spark, data_dir("sf0.01"), "documents").select("doc_id", "lang")
    rows = jobs.languages_job(spark, data_dir("sf0.01")).where("held_out").join(docs, "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in rows) / len(rows) > 0.97


def test_odd_rows_get_scores_and_keep_their_columns(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(12)], "doc_id long, quality int, toxic int")
    for module, train, score in ((quality, quality.train, quality.score_quality),
                                 (toxicity, toxicity.train, toxicity.score_toxicity)):
        for known in (labels, labels.where("false")):
            rows = score(odd_docs, train(odd_docs, known)).collect()
            assert len(rows) == odd_docs.count() and all(0 <= r.score <= 1 for r in rows)
        assert score(no_docs, train(no_docs, labels)).count() == 0


def test_texts_without_letters_have_no_language(odd_docs, no_docs):
    found = language.identify(odd_docs, language.train(odd_docs)).collect()
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or "")) for r in found)
    assert {r.lang_pred for r in language.identify(odd_docs, language.train(no_docs)).collect()} == {"und"}


@pytest.fixture(scope="module")
def findings(spark):
    """Made-up keys, long words and paths; none is a real credential."""
    key = F.sha1(F.col("id").cast("string").cast("binary"))
    return spark.range(300).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, F.concat(
        F.lit('set token = "'), key, F.lit('" here'))).when(F.col("id") % 3 == 1, F.concat(
            F.lit("see files/archive/"), key, F.lit(".txt"))).otherwise("an incomprehensibilities word").alias("text"))


def test_the_forest_tells_secrets_from_paths_and_words(spark, findings, odd_docs, no_docs):
    found = secret_scan.candidates(findings)
    dictionary = secret_scan.frequent_words(findings)
    labelled = found.where("doc_id < 200").withColumn("label", (F.col("doc_id") % 3 == 0).cast("int"))
    model = secret_scan.train(labelled, dictionary)
    secrets = secret_scan.find_secrets(found.where("doc_id >= 200"), model, dictionary).collect()
    assert sorted(r.doc_id for r in secrets) == [i for i in range(200, 300) if i % 3 == 0]
    odd = secret_scan.candidates(odd_docs)
    assert odd.count() == 2
    assert secret_scan.find_secrets(secret_scan.candidates(no_docs), model, dictionary).count() == 0


def test_candidates_carry_their_surroundings(spark):
    # Made-up values, not credentials.
    text = "key=AAAABBBBCCCCDDDD1 then 'EEEEFFFFGGGGHHHH2'"
    rows = secret_scan.candidates(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [(r.place, r.candidate) for r in rows] == [(0, "AAAABBBBCCCCDDDD1"), (1, "EEEEFFFFGGGGHHHH2")]
    assert (rows[1].before, rows[1].after) == ("key=AAAABBBBCCCCDDDD1 then '", "'")


def test_assigned_values_of_any_form_are_candidates(spark):
    # Made-up values, not credentials.
    texts = ['password = "p@ss w0rd!"', "db_passwd: 'x#1.y'", "API_KEY=ab$12 next", '{"accessToken": "a.b"}',
             "AWS_SECRET_ACCESS_KEY=abcd/efgh+1234567890", "monkey: banana", 'secret = ""', "é" * 50 + " pwd=é1"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = secret_scan.with_features(secret_scan.candidates(docs), ["word"]).collect()
    found = {r.doc_id: r for r in sorted(rows, key=lambda r: r.place)}
    assert {i: r.candidate for i, r in found.items()} == {
        0: "p@ss w0rd!", 1: "x#1.y", 2: "ab$12", 3: "a.b", 4: "abcd/efgh+1234567890", 7: "é1"}
    assert found[4].before == "AWS_SECRET_ACCESS_KEY=" and found[7].before == "é" * 35 + " pwd="
    assert all(r.named and r.assigned for r in found.values())
