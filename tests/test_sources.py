"""Tests for file formats, KeyedTable, and the shared checkpoint directory."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from reelrank.plans import ingest
from reelrank.plans.retrieval_data import prepare_retrieval_data
from reelrank.runtime import get_checkpoint_dir
from reelrank.schema import EXAMPLE_COLUMNS, to_ddl
from reelrank.sources import keyed_table
from reelrank.sources.example_files import read_split_files, write_split_files
from reelrank.sources.files import Folder, content_digest, create_scratch_folder
from reelrank.sources.keyed_table import KeyedTable
from reelrank.sources.tables import read_table
from tests import odd_tables
from tests.support import assert_same_rows, create_df, read_json, collect_sorted_rows

ID_VALUE_SCHEMA = "id bigint, value string"


def test_every_line_is_accepted_or_rejected_with_a_reason(spark, odd_dir, tmp_path):
    for _ in range(2):
        accepted_df = ingest.ingest_feed(spark, "ratings", odd_dir, tmp_path)
    rejected_rows = read_table(spark, tmp_path, "ratings_rejected").collect()
    assert accepted_df.count() == 6
    assert Counter(row.reason for row in rejected_rows) == {
        "empty_line": 3,
        "wrong_field_count": 2,
        "missing_user_id": 1,
        "invalid_user_id": 1,
        "invalid_rating": 5,
        "invalid_rated_at": 1,
    }


def test_ingests_directory_of_latin1_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a").write_bytes(
        '1|30|F| "café" |007\r\n\nshort\n'.encode("latin-1")
    )
    (tmp_path / "in" / "b").write_bytes(b"2||||")
    users_df = ingest.ingest_feed(spark, "users", str(tmp_path / "in"), tmp_path)
    assert collect_sorted_rows(users_df) == [
        (1, 30, "F", ' "café" ', "007"),
        (2, None, None, None, None),
    ]
    assert read_table(spark, tmp_path, "users_rejected").count() == 2
    with pytest.raises(ValueError, match="Unknown feed"):
        ingest.ingest_feed(spark, "clicks", str(tmp_path / "in"), tmp_path)


def test_prepares_examples_from_raw_movielens_files(spark, tmp_path):
    ratings_text = (
        "".join(f"1\t2\t{1 + 4 * (n % 2)}\t{n}\n" for n in range(10))
        + "1\t2\t3\t99\nbad\n"
    )
    (tmp_path / "u.data").write_text(ratings_text)
    (tmp_path / "u.user").write_bytes("1|30|F|café|007\n".encode("latin-1"))
    (tmp_path / "u.item").write_text("2|Title|01-Jan-1995|||0|1|1" + "|0" * 16 + "\n")
    examples_df = prepare_retrieval_data(spark, tmp_path, tmp_path / "out")
    assert collect_sorted_rows(examples_df.filter("split <> 'train'")) == [
        ("test", 1, 2, 30, "F", "café", "Action|Adventure", 9, 1),
        ("val", 1, 2, 30, "F", "café", "Action|Adventure", 8, 0),
    ]
    assert read_json(tmp_path, "out", "split_summary.json")["train"] == {
        "split": "train",
        "row_count": 8,
        "row_share": 0.8,
        "first_time": 0,
        "last_time": 7,
        "like_rate": 0.5,
    }


def test_csv_split_round_trip_preserves_strings(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        '"',
        '""',
        "a,b",
        "a\nb",
        "a\r\nb",
        "a\r",
        "\\",
        '\\"',
        "\\N",
        "#é🎬",
    ]
    rows = [
        ("val", n, 1, None, text, text, "War", 5, 1) for n, text in enumerate(texts)
    ]
    examples_df = create_df(spark, to_ddl({"split": "string", **EXAMPLE_COLUMNS}), rows)
    write_split_files(examples_df.replace("val", "train"), tmp_path)
    write_split_files(examples_df, tmp_path)
    assert_same_rows(read_split_files(spark, tmp_path), examples_df)


def test_csv_directories_load_same_rows_as_example_files_table(
    spark, odd_dir, tmp_path
):
    split_dirs = {}
    for file_id, split, text in odd_tables.build()["example_files"]:
        split_dir = tmp_path / (split or "unnamed")
        split_dir.mkdir(exist_ok=True)
        (split_dir / f"{file_id}.csv").write_bytes((text or "").encode())
        split_dirs[split] = str(split_dir)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        from_files_df = ingest.load_example_splits(spark, split_dirs, tmp_path / "a")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_same_rows(
        from_files_df, ingest.load_example_splits(spark, odd_dir, tmp_path / "b")
    )
    inferred_splits_df = ingest.load_example_splits(
        spark, str(tmp_path), tmp_path / "c"
    )
    assert_same_rows(inferred_splits_df, from_files_df.filter("split <> ''"))


def test_reloading_a_report_replaces_only_its_rows(spark, tmp_path):
    def load_reports(dir_name, json_by_id):
        reports = [
            (report_id, "line", f"v{report_id}", "ranker", text)
            for report_id, text in json_by_id.items()
        ]
        input_dir = odd_tables.write(tmp_path / dir_name, {"metric_reports": reports})
        metrics_df = ingest.record_metrics(spark, input_dir, tmp_path / "runs")
        return collect_sorted_rows(
            metrics_df, "report_id", "metric", "k", "metric_value"
        )

    load_reports(
        "first", {1: '{"auc": 0.5, "old": 1}', 2: '{"ndcg@10": 0.25}', 3: '{"auc": 1}'}
    )
    assert load_reports("second", {1: '{"auc": 0.75}', 3: "{", 4: '{"auc": null}'}) == [
        (1, "auc", None, 0.75),
        (2, "ndcg", 10, 0.25),
        (4, "auc", None, None),
    ]


def test_upsert_writes_only_changed_rows(spark, tmp_path):
    KeyedTable(spark, tmp_path, "id").overwrite(
        spark.range(200_000).selectExpr("id", "'a' value")
    )
    KeyedTable(spark, tmp_path, "id").upsert(
        spark.range(20).selectExpr("id * 7 id", "'b' value")
    )
    assert collect_sorted_rows(
        KeyedTable(spark, tmp_path, "id").read().groupBy("value").count()
    ) == [
        ("a", 199_980),
        ("b", 20),
    ]
    assert pq.read_table(max(tmp_path.iterdir()) / "rows").num_rows == 20


def test_update_prunes_buckets_by_key(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, "id", bucket_bytes=4000)
    table.overwrite(
        spark.range(40_000, numPartitions=1).selectExpr("id", "'old' as value")
    )
    keys = list(range(0, 40_000, 2000))
    files = list(tmp_path.glob("*/rows/_bucket=*/*.parquet"))
    pruned_files = [
        f for f in files if set(keys).isdisjoint(pq.read_table(f)["id"].to_pylist())
    ]
    assert len(files) == 64 and len(pruned_files) >= 44
    original_contents = [file.read_bytes() for file in pruned_files]
    for file in pruned_files:
        file.write_text("Made-up damage, which fails any read.")

    keys_df = create_df(spark, "id bigint", zip(keys))
    for _ in range(2):
        table.update(
            keys_df,
            lambda existing_df: existing_df.selectExpr("id", "value || '!' as value"),
        )
    matched_df = table.lookup(create_df(spark, "id int", zip(keys)))
    assert collect_sorted_rows(matched_df) == [(key, "old!!") for key in keys]
    assert table.lookup(keys_df.limit(0)).count() == 0
    for file, content in zip(pruned_files, original_contents):
        file.write_bytes(content)
    assert collect_sorted_rows(table.read().groupBy("value").count()) == [
        ("old", 39_980),
        ("old!!", 20),
    ]


@pytest.mark.parametrize("bucket_bytes", [keyed_table.BUCKET_BYTES, 30_000])
def test_compaction_preserves_rows_and_skips_large_base_layer(
    spark, tmp_path, monkeypatch, bucket_bytes
):
    monkeypatch.setattr(keyed_table, "MAX_LAYERS", 2)
    table = KeyedTable(spark, tmp_path, "id", bucket_bytes)
    expected = dict.fromkeys([None, *range(9000)], "a")
    table.overwrite(create_df(spark, ID_VALUE_SCHEMA, expected.items()))
    (base_dir,) = tmp_path.iterdir()
    bulk_change = dict.fromkeys(range(10, 20_000), "e")
    for change in (
        {1: "b", 2: None},
        {None: "c", 1: None},
        {2: "d"},
        bulk_change,
        {3: None},
    ):
        rows = [row for row in change.items() if row[1]]
        table.upsert(
            create_df(spark, ID_VALUE_SCHEMA, rows),
            create_df(spark, ID_VALUE_SCHEMA, change.items()),
        )
        expected = {key: value for key, value in (expected | change).items() if value}
        assert Counter(map(tuple, table.read().collect())) == Counter(expected.items())
        layers = read_json(max(tmp_path.iterdir()), "manifest.json")["layers"]
        assert len(layers) <= 2 and (layers[0]["name"] == base_dir.name) == (
            len(expected) < 10_000
        )


def test_append_is_idempotent_without_growing_manifest(spark, tmp_path):
    KeyedTable(spark, tmp_path, "id").overwrite(create_df(spark, ID_VALUE_SCHEMA, []))
    for source_id in "abcab":
        KeyedTable(spark, tmp_path, "id").append(
            create_df(spark, ID_VALUE_SCHEMA, [(1, source_id)]), (source_id, 0)
        )
    assert collect_sorted_rows(KeyedTable(spark, tmp_path, "id").read()) == [
        (1, "a"),
        (1, "b"),
        (1, "c"),
    ]
    assert read_json(max(tmp_path.iterdir()), "manifest.json")["mark"] == ["c", 0]


def test_failed_write_preserves_previous_state_and_can_be_retried(spark, tmp_path):
    def append_batch(df, batch_id):
        KeyedTable(spark, tmp_path, "id").fold(df, type(df).union, ("feed", batch_id))

    append_batch(create_df(spark, ID_VALUE_SCHEMA, [(1, "a")]), 0)
    new_rows_df = create_df(spark, ID_VALUE_SCHEMA, [(1, "b")])
    with pytest.raises(PySparkException, match="stop"):
        KeyedTable(spark, tmp_path, "id").update(
            new_rows_df,
            lambda existing_df: existing_df.filter("raise_error('stop') is null"),
            ("feed", 1),
        )
    # Simulate a truncated manifest left by a writer that crashed mid-write.
    (max(tmp_path.iterdir()) / "manifest.json").write_text('{"version": 2, "ho')
    assert collect_sorted_rows(KeyedTable(spark, tmp_path, "id").read()) == [(1, "a")]
    for batch_id in (1, 1, 0):
        append_batch(new_rows_df, batch_id)
    assert collect_sorted_rows(KeyedTable(spark, tmp_path, "id").read()) == [
        (1, "a"),
        (1, "b"),
    ]


def test_writer_removes_only_its_own_stale_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_LAYERS", 1)
    KeyedTable(spark, tmp_path, "id").overwrite(
        create_df(spark, ID_VALUE_SCHEMA, [(1, "earlier run")])
    )
    table = KeyedTable(spark, tmp_path, "id")
    for value in "abcd":
        table.upsert(create_df(spark, ID_VALUE_SCHEMA, [(1, value)]))
    assert [int(version.name[1:11]) for version in sorted(tmp_path.iterdir())] == [
        1,
        7,
        8,
        9,
    ]
    table.upsert(
        create_df(spark, ID_VALUE_SCHEMA, []),
        keys=create_df(spark, "id bigint", [(1,)]),
    )
    assert table.read().count() == 0


def test_digest_ignores_row_order_but_not_duplicates(spark):
    def compute_digest(*ids):
        return content_digest(create_df(spark, "id bigint", [(n,) for n in ids]))

    assert compute_digest(1, 2, 2) == compute_digest(2, 1, 2) != compute_digest(1, 3, 3)


def test_scratch_folders_are_created_under_checkpoint_dir(spark):
    first_dir = create_scratch_folder(spark)
    second_dir = create_scratch_folder(spark)
    assert first_dir != second_dir and Folder(spark, first_dir).has()
    assert Path(first_dir).parent == Path(get_checkpoint_dir(spark))


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
