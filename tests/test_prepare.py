import math
import shutil

import pytest
from pyspark.ml.linalg import VectorUDT

from tests.compare import assert_same_rows, collect_rows
from tests.shop import EDGE_CASE_CSV, HEADER
from tillroll import cli
from tillroll.models.encoding import FeatureModel
from tillroll.plans.features import decode_stored_indexes
from tillroll.plans.prepare import prepare_orders, profile_and_prepare_orders
from tillroll.schema import PREPARED_COLUMNS, RAW_COLUMNS, RAW_TYPES
from tillroll.session import shuffle_partitions
from tillroll.sources.csv_exports import read_exports


def write_exports(directory, *csv_texts):
    directory.mkdir(exist_ok=True)
    for i, csv_text in enumerate(csv_texts):
        (directory / f"export-{i}.csv").write_text(
            csv_text, encoding="utf-8", newline=""
        )
    return str(directory)


@pytest.fixture(scope="module")
def edge_exports(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("exports"), EDGE_CASE_CSV)


@pytest.fixture(scope="module")
def prepared(spark, edge_exports, tmp_path_factory):
    return prepare_orders(
        spark, edge_exports, str(tmp_path_factory.mktemp("prepared")), partitions=3
    )


def test_read_exports_tolerates_malformed_rows(spark, tmp_path):
    # Deliberately malformed CSV rows.
    csv_text = '\n \t\nAny,Header\nt,007,"",,"a,b"," say \\"hi\\" ", 1e1 ,ü\r\n\nt,o\nt,o,p,c,k, ,12x,u,extra\n'
    raw_df = read_exports(
        spark, write_exports(tmp_path, f"{csv_text}{HEADER}\n", HEADER)
    )
    assert raw_df.dtypes == list(RAW_TYPES.items())
    assert collect_rows(raw_df) == [
        ("t", "007", None, None, "a,b", ' say "hi" ', 10.0, "ü"),
        ("t", "o", None, None, None, None, None, None),
        ("t", "o", "p", "c", "k", " ", None, "u"),
        (*RAW_COLUMNS[:6], None, "user_id"),
    ]


def test_read_exports_handles_row_with_many_extra_fields(spark, tmp_path):
    exports_dir = write_exports(
        tmp_path, f"{HEADER}\nt,o,p,c,k,b,1,u{',x' * 100_000}\n"
    )
    assert collect_rows(read_exports(spark, exports_dir)) == [
        ("t", "o", "p", "c", "k", "b", 1.0, "u")
    ]


def test_prepare_counts_rows_per_stage_and_restores_session_config(spark, prepared):
    assert prepared.counts == {
        "raw": 18,
        "after_missing": 13,
        "after_dedup": 10,
        "clean": 8,
    }
    assert shuffle_partitions(spark) == 8


def test_dataset_is_partitioned_by_month_and_has_vector_column(spark, prepared):
    assert prepared.table.folders().keys() == {"2020-04", "2020-05", "2020-06", None}
    assert (
        spark.read.parquet(prepared.table.path).schema["features_scaled"].dataType
        == VectorUDT()
    )
    assert tuple(prepared.read().columns) == PREPARED_COLUMNS


def test_stored_lines_are_encoded(prepared):
    stored_rows = prepared.read().collect()
    assert {row["brand"]: row["brand_idx"] for row in stored_rows} == {
        "acme": 0,
        "bolt": 1,
        "cora": 2,
        "unknown": 3,
    }
    assert [
        label
        for _, label in sorted(
            {(row["category_idx"], row["category"]) for row in stored_rows}
        )
    ] == [
        "kids.toys",
        "electronics.tablet",
        "electronics.audio.headphone",
        "furniture",
        "unknown",
    ]
    for row in stored_rows:
        assert row["features_scaled"][:3] == pytest.approx(
            [(row["price"] - 45) / math.sqrt(9400 / 7)] * 2 + [0]
        )


def test_output_is_independent_of_input_file_split_and_stale_partitions(
    spark, prepared, tmp_path
):
    csv_lines = EDGE_CASE_CSV.splitlines()[1:]
    exports_dir = write_exports(
        tmp_path / "exports",
        *("\n".join([HEADER, *csv_lines[part::3]]) for part in range(3)),
    )
    stale_partition = tmp_path / "dataset" / "year_month=1999-01"
    stale_partition.mkdir(parents=True)
    (stale_partition / "part-0.parquet").write_text("left by a stopped run")
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    rerun_result = prepare_orders(
        session, exports_dir, str(stale_partition.parent), partitions=2
    )
    assert_same_rows(collect_rows(rerun_result.read()), collect_rows(prepared.read()))


def test_prepare_refuses_to_overwrite_input(spark, tmp_path):
    with pytest.raises(ValueError, match="would replace the input"):
        prepare_orders(
            spark,
            write_exports(tmp_path / "exports", EDGE_CASE_CSV),
            f"file:{tmp_path}/",
        )


def test_prepare_rejects_output_path_inside_input(spark, tmp_path):
    with pytest.raises(ValueError, match="lies inside the input"):
        prepare_orders(
            spark, write_exports(tmp_path, EDGE_CASE_CSV), f"{tmp_path}/processed"
        )


def test_copied_dataset_decodes_indexes_before_and_after_overwrite(
    spark, prepared, tmp_path
):
    copy_dir = str(shutil.copytree(prepared.table.path, tmp_path / "copy"))
    brands_df = (
        decode_stored_indexes(spark, copy_dir)
        .filter("feature = 'brand'")
        .drop("feature")
    )
    assert sorted(collect_rows(brands_df)) == [
        (0.0, "acme", 3),
        (1.0, "bolt", 2),
        (2.0, "cora", 2),
        (3.0, "unknown", 1),
    ]
    new_exports_dir = write_exports(
        tmp_path / "exports", f'{HEADER}\nt,o,p,c, ,"ё,\t\\"x",1,u'
    )
    prepare_orders(spark, new_exports_dir, copy_dir, partitions=1)
    decoded_rows = collect_rows(decode_stored_indexes(spark, copy_dir))
    assert sorted(decoded_rows) == [
        ("brand", 0.0, 'ё,\t"x', 1),
        ("category", 0.0, "", 1),
    ]


def test_profile_report_contains_expected_statistics(spark, edge_exports, tmp_path):
    report = {}
    for section, item, value in collect_rows(
        profile_and_prepare_orders(spark, edge_exports, str(tmp_path), partitions=2)
    ):
        report.setdefault(section, {})[item] = value
    price_stats = {
        "count": 8,
        "mean": 45,
        "stddev": pytest.approx(36.6450, abs=1e-4),
        "min": 10,
        "max": 100,
    }
    assert report == {
        "nulls": dict(zip(RAW_COLUMNS, [0, 2, 0, 2, 2, 2, 3, 2], strict=True)),
        "rows": {
            "raw": 18,
            "after_missing": 13,
            "after_dedup": 10,
            "clean": 8,
            "read_back": 8,
        },
        "top_brand": {"acme": 3, "bolt": 2, "cora": 2, "unknown": 1},
        "top_category": {"electronics": 3, "kids": 3, "furniture": 1, "unknown": 1},
        "price": price_stats,
        "total_amount": price_stats,
        "quantity": {"count": 8, "mean": 1, "stddev": 0, "min": 1, "max": 1},
    }


def test_prepare_command_reports_counts_and_saves_model(
    spark, edge_exports, tmp_path, capsys
):
    path_args = [
        "--input",
        edge_exports,
        "--output",
        f"{tmp_path}/dataset",
        "--model",
        f"{tmp_path}/model",
    ]
    assert cli.main(["prepare", *path_args, "--partitions", "2"]) == 0
    assert capsys.readouterr().out.splitlines() == [
        "raw\t18",
        "after_missing\t13",
        "after_dedup\t10",
        "clean\t8",
    ]
    assert FeatureModel.load(spark, f"{tmp_path}/model").moments["price"].mean == 45


def test_prepare_command_fails_without_clean_lines_and_preserves_target(
    spark, tmp_path, capsys
):
    exports_dir = write_exports(tmp_path / "exports", f"{HEADER}\nt,o,p,c,k,b,0,u\n")
    target_dir = tmp_path / "dataset"
    target_dir.mkdir()
    (target_dir / "earlier").touch()
    assert (
        cli.main(
            [
                "prepare",
                "--input",
                exports_dir,
                "--output",
                str(target_dir),
                "--partitions",
                "2",
            ]
        )
        == 1
    )
    assert "No clean order line" in capsys.readouterr().err
    assert [path.name for path in target_dir.iterdir()] == ["earlier"]


def test_run_command_writes_result(spark, small_tables, tmp_path):
    assert (
        cli.main(
            [
                "run",
                "quality.stage_funnel",
                "--input",
                small_tables,
                "--result",
                f"{tmp_path}/funnel",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/funnel").count() == 4
    with pytest.raises(SystemExit):
        cli.main(
            [
                "run",
                "quality.stage_funnel",
                "--input",
                small_tables,
                "--output",
                str(tmp_path),
            ]
        )


def test_explore_command_outputs_same_charts_for_exports_and_prepared_dataset(
    edge_exports, prepared, capsys
):
    def run_explore(*args):
        assert cli.main(["explore", "--input", *args]) == 0
        return set(capsys.readouterr().out.splitlines())

    exports_output = run_explore(f"{edge_exports}/export-0.csv")
    assert exports_output > {
        "null_pct\tprice\t16.67",
        "duplicates\tremoved_pct\t23.08",
        "price_range\thi\t100.0",
    }
    assert exports_output > {
        "brand\tacme\t3.0",
        "month\t2020-04\t250.0",
        "category\tkids\t37.5",
        "price\t60\t2.0",
    }
    chart_lines = {
        text
        for text in exports_output
        if not text.startswith(("null_pct", "duplicates"))
    }
    assert run_explore(prepared.table.path) == chart_lines
    assert "brand\tacme\t3.0" not in run_explore(edge_exports, "--sample")


@pytest.mark.parametrize(
    "plan, shown",
    [("quality.null_profile", "16.67"), ("exploration.explore_sample", "panel")],
)
def test_history_plans_accept_csv_export_directory(
    spark, edge_exports, capsys, plan, shown
):
    assert cli.main(["run", plan, "--input", edge_exports]) == 0
    assert shown in capsys.readouterr().out


def test_list_command_lists_all_plans(capsys):
    assert cli.main(["list"]) == 0
    assert [text.split()[0] for text in capsys.readouterr().out.splitlines()] == list(
        cli.available_plans()
    )
