"""Ready-made corpus jobs over a folder of small tables made up for the tests."""

from __future__ import annotations

import hashlib
from zlib import crc32

import pytest

from veilscan.llm import jobs
from veilscan.session import job_path


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    line = "a line that three documents share"
    texts = [None, "", "one", f"x\n{line}", f"{line} \ny", f"z\n {line}", "word " * 3000]
    spark.createDataFrame([(i, t, "src") for i, t in enumerate(texts)], "doc_id long, text string, source string").write.parquet(f"{root}/documents.parquet")
    return root


def test_a_second_run_encodes_nothing(spark, folder):
    first = sorted(map(tuple, jobs.token_counts(spark, folder).collect()))
    cached = spark.read.parquet(job_path(spark, "token-counts", "cache")).count()
    assert sorted(map(tuple, jobs.token_counts(spark, folder).collect())) == first
    assert spark.read.parquet(job_path(spark, "token-counts", "cache")).count() == cached
    assert {i: over for i, *_, over in first} == {i: i == 6 for i in range(7)}
    assert first[0] == (0, 0, 0, False)


def test_kept_lines_and_their_digest(spark, folder):
    kept = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in jobs.repeated_lines(spark, folder).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert kept[0] == kept[1] == (1, 0, digest(""))
    assert kept[3] == (2, 1, digest("x")) and kept[4] == (2, 1, digest("y"))
    assert kept[5] == (2, 0, digest("z\n a line that three documents share"))


def test_held_out_documents(spark, folder):
    scores = jobs.language_model_scores(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in scores} == {i: crc32(str(i).encode()) % 7 == 2 for i in range(7)}
    assert {r.doc_id: r.n_tokens for r in scores}[6] == 3001
