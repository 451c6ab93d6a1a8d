"""Compare the query entry points with their reference SQL statements."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skytally.llm import queries, statements
from tests.llm.corpus import EDGE_CASE_ROWS, random_words, sort_rows

SQL_BY_QUERY = {
    queries.benchmark_overlap: statements.BENCHMARK_OVERLAP_SQL,
    queries.repeated_passages: statements.REPEATED_PASSAGES_SQL,
    queries.url_verdicts: statements.URL_VERDICTS_SQL,
}


@pytest.fixture(scope="module")
def odd_corpus_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    passage = " ".join(random_words(1, 40))
    docs = [
        *EDGE_CASE_ROWS,
        (1, f"Before {passage}, the SAME row"),
        (1, f"{passage}\nafter"),
        (2, "again " * 36),
    ]
    items = [
        ("b", passage),
        ("a", "The same; row"),
        ("a", "one id"),
        (None, "two texts"),
        ("c", None),
    ]
    urls = [
        None,
        "com/",
        "http://A.com",
        "x://WWW.example.com/en/?q",
        "http://my.example.com/en/",
        "x://a.net/fr#/",
    ]
    tables = {
        "documents": ("doc_id", "text", docs),
        "benchmark": ("item_id", "text", items),
    }
    for name, (*columns, rows) in (
        tables | {"pages": ("page_id", "url", enumerate(urls))}
    ).items():
        pq.write_table(
            pa.Table.from_pylist([dict(zip(columns, row)) for row in rows]),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize("data", ["sample_dir", "odd_corpus_dir"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, request, query, data):
    data_dir = request.getfixturevalue(data)
    result_df = query(spark, data_dir)
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(SQL_BY_QUERY[query])
        assert (result_df.columns, sort_rows(result_df)) == (
            expected.columns,
            sort_rows(expected.fetchall()),
        )
