import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, make_edge_case_rows, generate_prose
from tests.support import make_df

CONFLICTING_COLUMN_NAMES = """
    a b accepted contaminated count end found group held_out item key kept kind label lang_pred length licences n
    n_bytes n_shingles n_tokens n_words node offset owner ratio reason registers row_key row_no score seeds shard
    size slot spans start
""".split()


def write_corpus(spark, output_dir, rows, benchmark_items):
    """Write the documents and benchmark tables with extra columns that collide with the operators' internal names."""
    extra_columns = {
        name: F.lit(f"own {name}") for name in [*CONFLICTING_COLUMN_NAMES, "with.dot"]
    }
    documents(spark, rows).withColumns(extra_columns).repartition(3).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    make_df(spark, "item_id long, text string", benchmark_items).withColumns(
        extra_columns
    ).write.parquet(f"{output_dir}/benchmark.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    benchmark_items = [
        (1, generate_prose(1, 30)),
        (1, generate_prose(1, 30)),
        (10, generate_prose(1, 14)),
        (2, "ONE, two!"),
        (None, generate_prose(2, 20)),
    ]
    benchmark_items += [
        (3, None),
        (4, "?!"),
        (5, "a a a"),
        (6, generate_prose("long", 3000)),
    ]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("odd_corpus"),
        make_edge_case_rows(),
        benchmark_items,
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("empty_corpus"), [], [])


@pytest.fixture(scope="session")
def null_corpus(spark, tmp_path_factory):
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("null_corpus"),
        [(None, None)] * 2,
        [(None, None)],
    )


@pytest.fixture(params=["small_dir", "odd_corpus", "empty_corpus", "null_corpus"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)
