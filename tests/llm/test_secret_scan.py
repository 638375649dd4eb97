"""The secret scan on documents with several kinds of secret, and on labels of one kind or none."""

from __future__ import annotations

import hashlib

import pytest

from tidewater.llm import secret_scan
from tidewater.llm.jobs import secrets_job

# Made up for the test: the values are digests of numbers, not credentials.
FORMS = ['password = "{}"', "secret: '{}'", 'api_key = "{}"', "Authorization: Bearer {}", 'token = "{}"',
         "an incomprehensibilities word", "number 12345678901234567890", "see files/archive/{}.txt"]


def documents(spark, tmp_path, forms, count):
    rows = [(i, "some text " + FORMS[forms[i % len(forms)]].format(hashlib.sha1(str(i).encode()).hexdigest()))
            for i in range(count)] + [(None, None), (None, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    return secrets_job(spark, str(tmp_path))


def test_secrets_of_every_kind_are_found(spark, tmp_path):
    found = documents(spark, tmp_path, range(8), 800).collect()
    assert sorted(r.doc_id for r in found) == [i for i in range(800) if i % 8 < 5]
    values = {i: hashlib.sha1(str(i).encode()).hexdigest() for i in range(800)}
    assert all(r.secret == values[r.doc_id][:4] + "***" and r.length == 40
               and r.secret_sha256 == hashlib.sha256(values[r.doc_id].encode()).hexdigest() for r in found)


@pytest.mark.parametrize("forms, secrets", [([0, 3], True), ([5, 6], False)])
def test_labels_of_one_kind_leave_the_rules_to_decide(spark, tmp_path, forms, secrets):
    found = documents(spark, tmp_path, forms, 20).collect()
    assert sorted(r.doc_id for r in found) == (list(range(20)) if secrets else [])


def test_no_documents_have_no_secrets(spark, tmp_path):
    assert documents(spark, tmp_path, [5], 0).count() == 0


def test_the_longest_word_is_covered():
    import re

    pattern = re.compile(secret_scan.any_word(["the", "them", "then", "cat"]))
    assert pattern.sub("", "themcatthxthe") == "thx"
    assert re.sub(secret_scan.any_word([]), "", "left") == "left"
