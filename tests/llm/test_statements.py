import pyarrow.parquet as pq

from tests.llm.test_embedding_dedup import COLUMNS, make_clustered_rows
from tests.support import make_arrow_table, assert_same_rows, run_sql
from trolleyline.llm import queries, statements


def assert_matches_expected(result, expected):
    assert result.columns == expected.column_names
    assert not all(expected["kept"].to_pylist())
    assert_same_rows(result, expected)


def test_exact_duplicate_groups_match_reference_sql(spark, sample_dir):
    result = queries.exact_duplicate_groups(spark, sample_dir)
    assert_matches_expected(
        result, run_sql(sample_dir, statements.EXACT_DUPLICATE_GROUPS)
    )


def test_embedding_components_match_reference_sql(spark, tmp_path):
    invalid_vectors = [None, [0.0] * 64, [None] + [1.0] * 63, [float("nan")] * 64] * 2
    rows = make_clustered_rows(64) + [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors, 1_000)
    ]
    pq.write_table(make_arrow_table(COLUMNS, rows), tmp_path / "embeddings.parquet")
    result = queries.embedding_components(spark, str(tmp_path))
    assert_matches_expected(
        result, run_sql(str(tmp_path), statements.EMBEDDING_COMPONENTS)
    )
