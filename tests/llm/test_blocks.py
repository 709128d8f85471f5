import pytest

from ledgerlens.llm import tasks
from ledgerlens.llm.blocks import BlockedCorpus, BlockPartitioning
from tests.support import assert_same_rows, collect_rows

BLOCK_BYTES, SPLIT_BYTES, FILES = 1000, 16_000, 48


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("blocks") / "docs")
    df = spark.range(0, 200 * FILES, 1, FILES).selectExpr(
        "id AS doc_id", "sha2(string(id), 256) AS text"
    )
    df.write.parquet(path, compression="none")
    return spark.read.parquet(path)


@pytest.fixture
def blocks(docs, configure, as_if_large):
    configure({"spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES)})
    return BlockedCorpus.store(docs, BLOCK_BYTES, with_records=True)


def get_plan_exchanges(df) -> list[str]:
    plan = (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    return [line for line in plan.splitlines() if "Exchange" in line]


def test_files_hold_many_blocks_and_task_count_scales_with_corpus_size(docs, blocks):
    assert blocks.table.select("block").distinct().count() > 10 * FILES
    assert len(blocks.table.inputFiles()) <= 2 * FILES
    assert blocks.shelving.buckets > tasks.choose_task_count(docs)


def test_map_routes_side_input_by_block_without_shuffling_corpus(spark, docs, blocks):
    block_rows = collect_rows(blocks.table.select("block", "doc_id", "text"))
    side_block_ids = {block for block, _, _ in block_rows if block % 3}
    side_df = spark.createDataFrame(
        [(block, str(block)) for block in side_block_ids], "block bigint, text string"
    )

    def attach_side_input(block):
        side_values = [",".join(block.notes["text"].to_pylist())] * len(block.rows)
        return {
            "doc_id": block.doc_ids,
            "text": block.rows["text"],
            "said": side_values,
        }

    result_df = blocks.map(
        attach_side_input, "doc_id bigint, text string, said string", side_df
    )
    assert_same_rows(
        collect_rows(result_df),
        [
            (*row, str(block) if block in side_block_ids else "")
            for block, *row in block_rows
        ],
    )
    assert len(get_plan_exchanges(result_df)) == 1


def test_without_excludes_rows_by_address(spark, docs, blocks):
    addresses_df = blocks.map(
        lambda block: {"address": block.addresses, "id": block.doc_ids},
        "address bigint, id bigint",
    )
    assert not get_plan_exchanges(addresses_df)
    remaining_df = blocks.without(addresses_df.where("id % 7 = 0"))
    assert_same_rows(
        collect_rows(remaining_df), collect_rows(docs.where("doc_id % 7 > 0"))
    )


def test_unknown_or_join_inflated_size_estimates_do_not_add_tasks(spark, docs):
    unknown_size_df = spark.sparkContext.parallelize([(1, "text")]).toDF(docs.schema)
    for df in (unknown_size_df, docs.join(docs.select("doc_id"), "doc_id")):
        assert BlockPartitioning.of(df, BLOCK_BYTES).buckets == tasks.choose_task_count(
            docs
        )
