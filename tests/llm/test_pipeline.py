import hashlib
import random
import weakref

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

import corpus_pipeline
from shelfmark.llm.batches import frugal
from shelfmark.scratch import stash
from tests.building import make_arrow_table
from tests.comparing import assert_rows_equal, get_physical_plan
from tests.llm.building import DOCUMENT_SCHEMA, documents, make_random_text


def test_each_stage_produces_expected_output(spark):
    rng = random.Random(17)
    texts = {
        doc_id: f"{make_random_text(rng, 90, 'abcdefg')}\nbad cafe faced a badge"
        for doc_id in range(30)
    }
    words = texts[5].split()[:90]
    rewrapped = "\n".join(
        " ".join(words[start : start + 9]) for start in range(0, 90, 9)
    )
    texts |= {
        30: None,
        31: "12345",
        32: "совсем другой язык",
        33: texts[4],
        34: rewrapped,
    }
    rows = [
        (doc_id, text, "xx" if doc_id < 30 else None, "a" if doc_id < 20 else "b")
        for doc_id, text in texts.items()
    ]
    docs_df = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")

    columns, stage_outputs = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = stash(stage(spark, docs_df, ""))
        stage_outputs.append(docs_df.collect())
    language_filtered, line_deduped, doc_deduped, mixed, tokenised = stage_outputs
    assert sorted(row.doc_id for row in language_filtered) == [*range(30), 33, 34]
    assert sorted(row.doc_id for row in line_deduped) == [*range(30), 34]
    assert [row.doc_id for row in line_deduped if "a badge" in row.text] == [0]
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    assert sorted(row.doc_id for row in doc_deduped) == list(range(30))
    assert [row.source for row in mixed].count("b") == 20
    digests = [
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest()) for row in mixed
    ]
    assert_rows_equal([(row.doc_id, row.decoded_sha256) for row in tokenised], digests)


def test_tokenise_uses_one_python_worker_per_task_and_small_batches(spark):
    plan = get_physical_plan(
        corpus_pipeline.tokenise(spark, documents(spark, [(1, "some text")]), "")
    )
    assert plan.count("MapInArrow") + plan.count("ArrowEvalPython") == 1
    assert spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch() == 4 << 20


def test_reference_cycles_are_garbage_collected_after_task():
    class Encoder:
        pass

    @frugal
    def task(batches):
        encoder = Encoder()
        encoder.cache = encoder
        yield weakref.ref(encoder)

    (encoder_ref,) = task(iter([]))
    assert encoder_ref() is None


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    pq.write_table(
        make_arrow_table([], StructType.fromDDL(f"{DOCUMENT_SCHEMA}, n_chars long")),
        tmp_path / "documents.parquet",
    )
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path)), [])
