"""Run every job on extreme inputs: only blank texts, or one very large text and its duplicate."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from liftboard.llm import jobs
from tests.llm.corpus import generate_text


@pytest.fixture(scope="module", params=["blank", "enormous"])
def source(request, tmp_path_factory):
    large_text = f"{generate_text(0, 150_000)} {'x' * 100_000} {'7' * 50_000}{' ' * 50_000}{'漢' * 20_000}{'a.' * 20_000}@"
    texts = (
        [None, "", " \n" * 40]
        if request.param == "blank"
        else [large_text, None, large_text]
    )
    source_dir = tmp_path_factory.mktemp(request.param)
    ids = [1, 2, 3]
    texts = pa.array(texts, pa.string())
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts}), source_dir / "documents.parquet"
    )
    pq.write_table(
        pa.table({"doc_id": ids, "quality": [1, 0, None]}),
        source_dir / "labels.parquet",
    )
    pq.write_table(
        pa.table({"page_id": ids, "url": ["a", None, ""], "html": texts}),
        source_dir / "pages.parquet",
    )
    return str(source_dir)


@pytest.mark.parametrize("job", jobs.JOBS.values(), ids=list(jobs.JOBS))
def test_job_returns_every_document_after_shuffle_output_loss(spark, source, job):
    result_df = job(spark, source)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert {row[0] for row in result_df.collect()} == {1, 2, 3}
