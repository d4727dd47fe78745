import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from halfstar.llm.frames import BROADCAST_SETTING
from tests.checking import session_settings
from tests.llm import corpus


def _write_folder(folder, rows):
    ids = pa.array([doc_id for doc_id, *_ in rows], pa.int64())
    urls = pa.array([None] * len(rows), pa.string())
    labels = pa.nulls(len(ids), pa.int32())
    vectors = pa.nulls(len(ids), pa.list_(pa.float32()))
    pq.write_table(corpus.table(rows), folder / "documents.parquet")
    pq.write_table(
        pa.table({"doc_id": ids, "quality": labels, "toxic": labels}),
        folder / "labels.parquet",
    )
    pq.write_table(
        pa.table({"vec_id": ids, "embedding": vectors, "label": labels}),
        folder / "embeddings.parquet",
    )
    pq.write_table(pa.table({"page_id": ids, "url": urls}), folder / "pages.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory):
    return _write_folder(
        tmp_path_factory.mktemp("corpus"), corpus.make_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return _write_folder(tmp_path_factory.mktemp("no_corpus"), [])


@pytest.fixture
def shuffled(spark):
    """Disable broadcasting of lookup tables to simulate a large corpus."""
    with session_settings(
        spark,
        {BROADCAST_SETTING: "-1", "spark.sql.execution.arrow.maxRecordsPerBatch": "37"},
    ):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    if request.param == "shuffled":
        request.getfixturevalue("shuffled")
